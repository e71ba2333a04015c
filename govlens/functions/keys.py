"""Name and type expressions.

A table is identified everywhere by its lower-cased ``catalog.schema.name``
key, with null parts skipped, so spellings that differ only in case meet in
joins.  Types are compared after one normalisation: exactly ``LONG`` is the
same type as ``BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type-name fragments of the two families that decide whether a stored
# identifier can keep its leading zeros.
NUMERIC_TYPE_WORDS = ("int", "long", "bigint", "short", "double", "float", "decimal", "numeric")
TEXT_TYPE_WORDS = ("string", "varchar", "char")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qualified_name(catalog: str | Column, schema: str | Column, name: str | Column) -> Column:
    """``catalog.schema.name`` as written; null parts are skipped."""
    return F.concat_ws(".", _col(catalog), _col(schema), _col(name))


def table_key(catalog: str | Column, schema: str | Column, name: str | Column) -> Column:
    """Case-insensitive qualified name, the join key of every table."""
    return F.lower(qualified_name(catalog, schema, name))


def normalize_type(data_type: str | Column) -> Column:
    """Exactly ``LONG`` (case-sensitive) becomes ``BIGINT``; anything else passes."""
    c = _col(data_type)
    return F.when(c == F.lit("LONG"), F.lit("BIGINT")).otherwise(c)


def _contains_any(text: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(text, F.lit(w))
    return cond


def type_family(data_type: str | Column) -> Column:
    """``numeric`` / ``text`` / ``other`` by unanchored, case-insensitive fragment.

    The match is a substring test, so ``INTERVAL`` lands in ``numeric`` (it holds
    ``int``).  A null type is ``other``.
    """
    t = F.lower(_col(data_type))
    return (
        F.when(t.isNull(), F.lit("other"))
        .when(_contains_any(t, NUMERIC_TYPE_WORDS), F.lit("numeric"))
        .when(_contains_any(t, TEXT_TYPE_WORDS), F.lit("text"))
        .otherwise(F.lit("other"))
    )


def exact_type_family(data_type: str | Column) -> Column:
    """Family of a whole type name: the lower-cased name must equal a family word."""
    t = F.lower(_col(data_type))
    return (
        F.when(t.isin(*NUMERIC_TYPE_WORDS), F.lit("numeric"))
        .when(t.isin(*TEXT_TYPE_WORDS), F.lit("text"))
        .otherwise(F.lit("other"))
    )


def has_text(c: str | Column) -> Column:
    """True when the value is not null and holds a character other than white space.

    Uses the Unicode white-space class, so a comment of only no-break or
    ideographic spaces counts as blank.
    """
    v = _col(c)
    return v.isNotNull() & F.regexp_like(v, F.lit(r"(?U)[^\s]"))


def first_name_part(c: str | Column) -> Column:
    """Text before the first ``.``, or the whole string when it has none."""
    return F.substring_index(_col(c), ".", 1)

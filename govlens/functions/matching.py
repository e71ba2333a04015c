"""Literal substring matching of text against a vocabulary held in a DataFrame.

A vocabulary is small by nature (policy terms, export fragments), so the usual
plan broadcasts it and tests every term against each row inside one
broadcast nested-loop join: the big side is never shuffled.  The broadcast is
taken only after the vocabulary's size is checked.  Past the limit the match
runs as an exact equi-join instead: every substring of the text whose length
equals some term's length is produced and joined to the terms on equality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most terms a vocabulary may hold and still be broadcast to every task.
BROADCAST_TERMS_LIMIT = 50_000


def contains_join(
    df: DataFrame,
    text: str,
    terms: DataFrame,
    term_col: str = "term",
    how: str = "inner",
    limit: int = BROADCAST_TERMS_LIMIT,
) -> DataFrame:
    """Pair each row of ``df`` with every term that is a literal substring of ``text``.

    ``text`` is a column of ``df`` that is already in the case to compare.
    ``terms`` holds ``term_col`` and any payload columns.  With ``how='left'``
    rows without a match are kept once with null term columns; ``left_semi`` keeps
    each matching row once, without term columns.  Null text never matches; an
    empty term matches every non-null text.  ``limit`` changes the plan only,
    never the result.
    """
    n_terms = terms.count()
    if n_terms <= limit:
        cond = F.col(text).isNotNull() & (F.instr(F.col(text), F.col(term_col)) > 0)
        return df.join(F.broadcast(terms), cond, how)
    return _contains_by_substrings(df, text, terms, term_col, how)


def _contains_by_substrings(df: DataFrame, text: str, terms: DataFrame, term_col: str, how: str) -> DataFrame:
    # The set of distinct term lengths is bounded by the longest term, so it is
    # safe to bring to the driver; the terms themselves stay distributed.
    lengths = sorted(r[0] for r in terms.select(F.length(term_col)).distinct().collect() if r[0] is not None)
    texts = df.select(F.col(text).alias("__text")).where("__text is not null").distinct()
    grams = [
        texts.where(F.length("__text") >= n).select(
            "__text", F.explode(F.expr(f"transform(sequence(1, length(__text) - {n} + 1), i -> substring(__text, i, {n}))")).alias("__gram")
        )
        for n in lengths
    ]
    found = reduce(DataFrame.unionByName, grams, texts.select("__text", F.lit(None).cast("string").alias("__gram"))).distinct()
    pairs = found.join(terms, F.col("__gram") == F.col(term_col)).drop("__gram")
    return df.join(pairs, F.col(text) == F.col("__text"), how).drop("__text")

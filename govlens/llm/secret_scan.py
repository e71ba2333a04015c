"""Secrets in text, found through an inverted index of trigrams.

Every rule is a regular expression.  From its parse tree come the literal
strings that each match must hold, and from these a Boolean query over
trigrams: any of some alternatives, each needing all of its trigrams.  The
index holds, for the trigrams that some rule asks for, the documents that
contain them.  Intersecting postings leaves few candidates, and only their
texts are matched against the rule.  A rule without a mandatory trigram scans
every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.llm.spans import count_kind, in_order, match_spans, no_spans, span_list
from govlens.llm.tables import texts_by_row, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and optionally the shortest value in group ``value_group``."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 0


# A value that is too short drops the whole match, which is not tried again.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value_group=2, min_value=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of tokens and keys that carry a fixed prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def literal_runs(pattern: str) -> list[list[str]]:
    """Alternatives of literal runs, lower-cased: every match contains all runs of at least one alternative."""
    from re import _constants as op, _parser

    def walk(nodes) -> list[list[str]]:
        found = [[""]]  # the last run of each alternative is still growing
        for code, value in nodes:
            if code is op.LITERAL:
                found = [[*runs[:-1], runs[-1] + chr(value).lower()] for runs in found]
            elif code is op.SUBPATTERN:
                found = joined(found, walk(value[-1]))
            elif code is op.BRANCH:
                found = joined(found, [runs for branch in value[1] for runs in walk(branch)])
            elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1):
                found = [[*runs] for runs in found] + joined(found, walk(value[2]))
            else:  # a class or a loop: whatever it matches ends the literal
                found = [[*runs, ""] for runs in found]
            if len(found) > 64:
                return [[""]]
        return found

    def joined(left: list[list[str]], right: list[list[str]]) -> list[list[str]]:
        return [[*a[:-1], a[-1] + b[0], *b[1:]] for a in left for b in right]

    return walk(_parser.parse(pattern))


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """The pattern as alternatives of trigrams that must all occur; None if some alternative has none."""
    options = {frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)) for runs in literal_runs(pattern)}
    return None if frozenset() in options else sorted((o for o in options if not any(x < o for x in options)), key=sorted)


def post(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, row) of the given trigrams, whatever the case."""
    lowered = F.lower("text")
    held = F.filter(F.array(*[F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return texts.select("row", F.explode_outer(held).alias("trigram")).where("trigram is not null")


def _rule_spans(text: Column, rule: Rule) -> Column:
    spans = match_spans(text, rule.pattern, rule.kind)
    if rule.value_group:
        # Numbering the values by match keeps those that are long enough.
        values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value_group))
        spans = F.zip_with(spans, values, lambda s, v: F.when(F.length(v) >= rule.min_value, s))
        return F.filter(spans, lambda s: s.isNotNull())
    return spans


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PREFIX_RULES) -> DataFrame:
    """(doc_id, spans) for every document: an array of kind, start, stop and value of each secret, in code points.

    A null text counts as empty.  A document without secrets has an empty array.
    Rows that share a doc_id or have none each get the spans of their own text.
    """
    texts = texts_by_row(documents)
    queries = {r: trigram_query(r.pattern) for r in rules}
    indexed = {r: q for r, q in queries.items() if q}
    # Rules without a mandatory trigram read each text where it lies; a cheap test comes before the places.
    scans = [F.when(F.col("text").rlike(r.pattern), _rule_spans(F.col("text"), r)).otherwise(no_spans()) for r in rules if r not in indexed]
    scanned = texts.select("row", F.concat(*scans, no_spans()).alias("spans"))
    if not indexed:
        return scanned.select("row.doc_id", "spans")
    trigrams = sorted({t for q in indexed.values() for option in q for t in option})
    postings = written(post(texts, trigrams), "trigram-postings")
    held = postings.groupBy("row").agg(F.collect_set("trigram").alias("held"))  # as many as the rules ask for, at most

    def matches(query: list[frozenset[str]]) -> Column:
        return reduce(Column.__or__, [reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(option)]) for option in query])

    flags = [matches(q).alias(f"has_{r.kind}") for r, q in indexed.items()]
    candidates = written(held.select("row", *flags).where(reduce(Column.__or__, [F.col(f"has_{r.kind}") for r in indexed])), "secret-candidates")
    verified = (
        texts.join(candidates, "row")
        .select("row", F.concat(*[F.when(F.col(f"has_{r.kind}"), _rule_spans(F.col("text"), r)).otherwise(no_spans()) for r in indexed]).alias("more"))
        .where(F.size("more") > 0)
    )
    found = written(verified.groupBy("row").agg(F.max("more").alias("more")), "secret-spans")
    return scanned.join(found, "row", "left").select("row.doc_id", F.concat("spans", F.coalesce("more", no_spans())).alias("spans"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and places of secrets per document: n_assign, n_access, n_hex, base_sha256 over the places of these three kinds, and spans with all kinds."""
    base, kinds = [r.kind for r in BASE_RULES], [r.kind for r in BASE_RULES + PREFIX_RULES]
    found = find_secrets(documents).select("doc_id", in_order(F.col("spans"), kinds, by_kind_first=False).alias("spans"))
    basic = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base],
        F.sha2(span_list(basic), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
    )

"""Near duplicates by SimHash fingerprints that differ in a few bits.

Two fingerprints a few bits apart are found by anchor points.  The anchors are
a covering code over all 64 bits: two blocks of 23 bits take the words of the
perfect binary Golay code (radius 3), one of 15 bits those of the perfect
Hamming code (radius 1), and the last three bits stand for themselves.  Every
fingerprint has one home anchor within the covering radius.  Each distinct
fingerprint is also copied to every anchor within radius plus threshold, about
200 of them, so a fingerprint meets all its neighbours at their home anchors,
and only fingerprints that meet are compared.  There are 2**38 anchors, so
unrelated fingerprints hardly ever meet, even among billions.

Exact copies share a fingerprint and enter the search once.  A fingerprint has
at most 2,080 others within two bits, so links cannot grow with the square of
a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.llm.components import connected_components
from govlens.llm.tables import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

_PART = 65_536


class Code(NamedTuple):
    """A perfect cyclic code: every value of ``bits`` bits lies within ``radius`` of exactly one word, a multiple of ``polynomial``."""

    bits: int
    radius: int
    polynomial: int

    @property
    def check_bits(self) -> int:
        return self.polynomial.bit_length() - 1


GOLAY = Code(23, 3, 0b110001110101)
HAMMING = Code(15, 1, 0b10011)
EVERY_VALUE = Code(3, 0, 1)
BLOCKS = (GOLAY, GOLAY, HAMMING, EVERY_VALUE)  # 64 bits, lowest first


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text; zero without words.

    A-Z are lowered, words end at ASCII white space, and a bit is set where
    more than half of the word shingles' XXH64 hashes, repeats included, set it.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _PART):
        part = hashes[at : at + _PART]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) with the SimHash of each whole text as a signed long; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, bits long")


@cache
def _errors(code: Code, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Error patterns by syndrome, and where each syndrome's begin: those within the radius, or of weight radius plus ``extra``."""
    every = np.arange(1 << code.bits, dtype=np.int32)
    weight = np.bitwise_count(every)
    errors = every[weight == code.radius + extra] if extra else every[weight <= code.radius]
    found = syndrome(errors, code)
    order = np.argsort(found, kind="stable")
    return errors[order].astype(np.int64), np.searchsorted(found[order], np.arange((1 << code.check_bits) + 1))


def syndrome(values: np.ndarray, code: Code) -> np.ndarray:
    """The remainder of each value by the code's polynomial; zero for a code word."""
    left = values.astype(np.int64)
    for bit in range(code.bits - 1, code.check_bits - 1, -1):
        left = np.where(left >> bit & 1, left ^ code.polynomial << (bit - code.check_bits), left)
    return left


def _reach(block: np.ndarray, code: Code, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Code words whose distance exceeds the covering radius by ``extra`` (zero: within it), with the row each belongs to."""
    errors, begins = _errors(code, extra)
    found = syndrome(block, code)
    count = begins[found + 1] - begins[found]
    row = np.repeat(np.arange(len(block)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return row, block[row] ^ errors[begins[found[row]] + within]


def anchors(bits: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for all anchors within the covering radius plus ``threshold`` of each fingerprint; zero gives the home anchor."""
    nothing = np.empty(0, np.int64)
    # At index e: rows and anchors, as far as built, that lie e bits beyond the radius.
    built = [(np.arange(len(bits)), np.zeros(len(bits), np.int64)), *[(nothing, nothing)] * threshold]
    at = 0
    for code in BLOCKS:
        block = bits >> at & (1 << code.bits) - 1
        longer = [[] for _ in built]
        for used, (row, anchor) in enumerate(built):
            for extra in range(threshold + 1 - used):
                again, word = _reach(block[row], code, extra)
                longer[used + extra].append((row[again], anchor[again] | word << at))
        built = [tuple(np.concatenate(part) for part in zip(*parts)) for parts in longer]
        at += code.bits
    rows, found = zip(*built)
    return np.concatenate(rows), np.concatenate(found)


def _to_anchors(threshold: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            for at in range(0, len(bits), _PART // 16):
                part = bits[at : at + _PART // 16]
                row, anchor = anchors(part, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "bits"])

    return spread


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every pair (bits, other) of different fingerprints at most ``max_bits`` apart; ``distinct`` holds each one once.

    Spark sizes the copies by the table they are made from, some 200 times too
    small, so the join is told to sort both sides instead of broadcasting them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    home = distinct.mapInArrow(_to_anchors(0), "anchor long, bits long")
    copied = distinct.mapInArrow(_to_anchors(max_bits), "anchor long, other long")
    near = (F.col("bits") < F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits)
    return home.join(copied.hint("merge"), (home.anchor == copied.anchor) & near).select("bits", "other")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked where their fingerprints differ in ``max_bits`` bits
    or fewer; component_id is the smallest doc_id reachable over links, the
    document itself included.  Texts without words, null ones included, have
    fingerprint zero and are linked like any other.  Other columns are ignored.
    """
    marked = written(fingerprints(documents, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    pairs = near_fingerprints(distinct.select("bits"), max_bits)
    named = pairs.join(distinct, "bits").select(F.col("node").alias("a"), F.col("other").alias("bits")).join(distinct, "bits").select("a", F.col("node").alias("b"))
    component = connected_components(named)
    groups = distinct.join(component, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

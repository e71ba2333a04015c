"""How likely a text is under a language model of the corpus: interpolated modified Kneser-Ney over word pairs.

Spark counts words and pairs of neighbouring words, and writes them as sorted arrays of
hashes and numbers.  Scoring tasks memory-map the arrays and look up whole batches of
sorted words at once, so a batch passes over the arrays from front to back.  The model
grows with the corpus; no task and no driver holds it.

A word's place in the sorted vocabulary is its number.  Pairs are ordered by the numbers of
both words and split by range, so the pairs of a very frequent word spread over partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.llm.hashing import word_hashes
from govlens.llm.sorted_arrays import ArrayWriter, array_folder, mapped, write_arrays
from govlens.llm.tables import written

# The hash of the token that ends each text.
END = np.array([0x656E64], dtype=np.uint64)
_CHUNK = 4 << 20  # bytes of text handled at once
_HELD = 1 << 20
# Discounts where the corpus is too small to estimate them.
FALLBACK = (0.5, 1.0, 1.5)


class Model(NamedTuple):
    """Where the arrays lie, and the numbers that hold for the whole corpus; ``discounts`` are those of pairs seen once, twice and more often."""

    words_folder: str
    pairs_folder: str
    rates_folder: str
    tokens: int
    words: int
    discounts: tuple[float, float, float]
    unseen: float


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many entries were counted once, twice, three and four times."""
    if not min(n1, n2, n3, n4):
        return FALLBACK
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return found if all(0 < d <= k for k, d in enumerate(found, 1)) else FALLBACK


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(doc_ids, lengths, hashes) of a few texts at a time: lower-cased words, each text closed by ``END``."""
    ids, found, size = [], [], 0

    def chunk():
        return ids, np.array([len(f) for f in found]), np.concatenate(found)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            ids.append(doc_id)
            found.append(np.concatenate((word_hashes(text.lower()), END)))
            size += len(text) + 1
            if size > _CHUNK:
                yield chunk()
                ids, found, size = [], [], 0
    if ids:
        yield chunk()


def _summed(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of the columns in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0))))
    return [c[new] for c in columns], np.diff(np.append(new, len(order)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, hashes in _tokens(batches):
        (word,), n = _summed(hashes.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])


def word_numbers(folder: str, hashes: np.ndarray) -> np.ndarray:
    """The number of each word, -1 for unknown ones."""
    asked, back = np.unique(hashes.view(np.int64), return_inverse=True)
    number, before = np.full(len(asked), -1), 0
    for part in mapped(folder):
        keys = part["word"]
        low, high = np.searchsorted(asked, keys[0]), np.searchsorted(asked, keys[-1], "right")
        at = np.searchsorted(keys, asked[low:high])
        number[low:high] = np.where(keys[at] == asked[low:high], at + before, -1)
        before += len(keys)
    return number[back]


def _by_number(folder: str, column: str, numbers: np.ndarray) -> np.ndarray:
    """The column's value for each word number, zero for -1."""
    found, before = None, 0
    for part in mapped(folder):
        values = part[column]
        found = np.zeros(len(numbers), dtype=values.dtype) if found is None else found
        here = np.flatnonzero((numbers >= before) & (numbers < before + len(values)))
        found[here] = values[numbers[here] - before]
        before += len(values)
    return np.zeros(len(numbers)) if found is None else found


def _contexts(numbers: np.ndarray, lengths: np.ndarray, begin: int) -> np.ndarray:
    """The number of the word before each token; ``begin`` at the start of a text."""
    context = np.concatenate(([begin], numbers[:-1]))
    context[np.cumsum(lengths)[:-1]] = begin
    return context


def _count_pairs(folder: str, words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lengths, hashes in _tokens(batches):
            number = word_numbers(folder, hashes)
            (context, word), n = _summed(_contexts(number, lengths, words), number)
            yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(word), pa.array(n)], ["context", "word", "n"])

    return count


_COUNTED = ("total", "ones", "twos", "threes", "fours", "more", "preceded")


def _write_pairs(folder: str, width: int):
    """Writes sorted pairs, and returns for each word what it is followed by (``more``: three times or more often) and by how many words it is preceded."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, first, held = ArrayWriter(folder), None, []

        def rows(number, **counted):
            none = np.zeros(len(number), dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(number), *(pa.array(counted.get(c, none).astype(np.int64)) for c in _COUNTED)], ["number", *_COUNTED])

        def preceded():
            (word,), n = _summed(np.concatenate(held))
            return rows(word, preceded=n)

        for batch in batches:
            if not batch.num_rows:
                continue
            context, word, n = (batch.column(i).to_numpy() for i in range(3))
            if first is None:
                first = context[0]
                out.add(first=np.array([context[0], word[0]]))
            out.add(key=(context - first) * width + word, n=n)
            run = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
            yield rows(
                context[run], total=np.add.reduceat(n, run), more=np.add.reduceat((n > 2).astype(np.int64), run),
                **{c: np.add.reduceat((n == k).astype(np.int64), run) for k, c in enumerate(_COUNTED[1:5], 1)},
            )
            held.append(word)
            if sum(map(len, held)) > _HELD:
                yield preceded()
                held = []
        if held:
            yield preceded()
        out.close()

    return write


def _pair_counts(folder: str, context: np.ndarray, word: np.ndarray, width: int) -> np.ndarray:
    """How often each pair of numbers was counted; zero for unknown words."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    found = np.zeros(len(order), dtype=np.int64)
    parts = mapped(folder)
    begins = []
    for part in parts:
        low, high = np.searchsorted(context, part["first"][0]), np.searchsorted(context, part["first"][0], "right")
        begins.append(low + np.searchsorted(word[low:high], part["first"][1]))
    for part, low, high in zip(parts, begins, [*begins[1:], len(order)]):
        keys = part["key"]
        high = min(high, np.searchsorted(context, part["first"][0] + keys[-1] // width, "right"))
        asked = (context[low:high] - part["first"][0]) * width + word[low:high]
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        found[low:high] = np.where((keys[at] == asked) & (word[low:high] >= 0), part["n"][at], 0)
    back = np.empty_like(found)
    back[order] = found
    return back


def _discount(count: Column, by: tuple[float, float, float]) -> Column:
    return F.when(count == 1, by[0]).when(count == 2, by[1]).when(count > 2, by[2]).otherwise(0.0)


def train(documents: DataFrame) -> Model:
    """The model of all texts of ``documents`` (doc_id, text); null texts count as empty."""
    spark, texts = documents.sparkSession, _texts(documents)
    words_folder, pairs_folder, rates_folder = (array_folder(spark, f"model-{name}") for name in ("words", "pairs", "rates"))
    counts = written(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "model-word-counts")
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(write_arrays(words_folder), "rows long").agg(F.sum("rows")).first()

    pairs = texts.mapInArrow(_count_pairs(words_folder, words), "context long, word long, n long")
    pairs = pairs.repartitionByRange("context", "word").groupBy("context", "word").agg(F.sum("n").alias("n")).sortWithinPartitions("context", "word")
    seen = pairs.mapInArrow(_write_pairs(pairs_folder, words + 1), ", ".join(f"{c} long" for c in ("number", *_COUNTED)))
    seen = written(seen.groupBy("number").agg(*[F.sum(c).alias(c) for c in _COUNTED]), "model-word-pairs")

    times = [F.coalesce(F.count_if(F.col("preceded") == k), F.lit(0)) for k in range(1, 5)]
    *after, different = seen.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (*_COUNTED[1:5], "preceded")]).first()
    *before, = seen.agg(*times).first()
    upper, lower = discounts(*after), discounts(*before)
    spare = seen.agg(F.coalesce(F.sum(_discount(F.col("preceded"), lower)), F.lit(0.0))).first()[0]
    unseen = spare / different / (words + 1) if different else 1.0
    rates = seen.select(
        "number", F.col("total").cast("double").alias("total"),
        F.coalesce((upper[0] * F.col("ones") + upper[1] * F.col("twos") + upper[2] * F.col("more")) / F.nullif("total", F.lit(0)), F.lit(1.0)).alias("left"),
        ((F.col("preceded") - _discount(F.col("preceded"), lower)) / F.lit(float(different or 1)) + unseen).alias("alone"),
    )
    rates.repartitionByRange("number").sortWithinPartitions("number").mapInArrow(write_arrays(rates_folder), "rows long").agg(F.sum("rows")).first()
    return Model(words_folder, pairs_folder, rates_folder, tokens, words, upper, unseen)


def token_probabilities(model: Model, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, probability) of each token after the one before it.

    What pairs lose by the discount goes to the words by how many different words
    precede them, and what these lose to all words alike, an unknown one included.
    """
    number = word_numbers(model.words_folder, hashes)
    context = _contexts(number, lengths, model.words)
    times = _pair_counts(model.pairs_folder, context, number, model.words + 1)
    total = _by_number(model.rates_folder, "total", context)
    alone = np.where(number < 0, model.unseen, _by_number(model.rates_folder, "alone", number))
    kept = times - np.array([0.0, *model.discounts])[np.minimum(times, 3)]
    return number, np.where(total > 0, kept / np.maximum(total, 1) + _by_number(model.rates_folder, "left", context) * alone, alone)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the whole text, its end included;
    ``base_score`` is the same by smoothed word frequencies alone.  ``n_known`` counts
    tokens that the training texts hold.  Null and empty texts consist of their end.
    Repeated rows are each scored; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, hashes in _tokens(batches):
            number, probability = token_probabilities(model, hashes, lengths)
            count = _by_number(model.words_folder, "n", number)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            start = np.cumsum(lengths) - lengths
            columns = lengths, np.add.reduceat((count > 0).astype(np.int64), start), np.full(len(ids), model.tokens), np.add.reduceat(base, start), np.add.reduceat(np.log10(probability), start)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _texts(documents).mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

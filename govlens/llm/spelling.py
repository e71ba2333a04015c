"""Spelling variants: words grouped with a near word that is written far more often.

Two words are near if one edit, a letter replaced, dropped or added, turns one
into the other.  Near words are found in a trie that is a table of edges: a
state (word, letters left, node, edits) is joined to the edges that leave its
node, level by level, and a state that has made its one edit and ends at a word
gives a pair.

Three things keep the states few:

* Of a word with one edit, the half before or the half after the edit is
  intact.  One trie holds the words, another the words reversed, and in each the
  edit may only fall into the second half, where branches are few.
* Being near is mutual.  A replaced letter is looked for from the word with the
  smaller letter only, and a missing letter from the longer word only.
* An edit can only lead to another word where the trie branches or a word ends,
  so chains without a branch are one edge, whatever their length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.llm.hashing import mix, run_hashes
from govlens.llm.tables import written

MIN_LETTERS = 7
MIN_COUNT = 2
MORE_OFTEN = 10
_HELD_WORDS = 200_000
_LETTERS = 1 << 20


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for every word with enough letters and occurrences in all texts.

    Words are runs of Latin letters, accented ones included; only A-Z are
    lower-cased.  A task adds up its words before they are shuffled.
    """
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pattern.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(seen) > _HELD_WORDS:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    texts = documents.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, word): a row (id, side, depth, node, letter) for each prefix that a one-edit search can pass.

    Side 1 is the word reversed.  ``node`` is a hash of the prefix, ``letter``
    the code point after it, zero at the word's end.
    """
    for batch in batches:
        ids, words = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        at = 0
        while at < len(words):
            end, letters = at, 0
            while end < len(words) and letters < _LETTERS:
                letters += len(words[end])
                end += 1
            for side in (0, 1):
                part = [w[::-1] for w in words[at:end]] if side else words[at:end]
                codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
                size = np.array([len(w) for w in part])
                first = np.maximum(size - 1, 0) // 2
                count = size - first + 1
                row = np.repeat(np.arange(len(part)), count)
                depth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
                start = (np.cumsum(size) - size)[row]
                node = run_hashes(mix(2 * codes.astype(np.uint64) + np.uint64(side)), start, start + depth)
                letter = np.where(depth < size[row], np.append(codes, 0)[start + depth], 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at:end][row]), pa.array(np.full(len(row), side, dtype=np.int8)), pa.array(depth.astype(np.int32)), pa.array(node.view(np.int64)), pa.array(letter.astype(np.int32))],
                    ["id", "side", "depth", "node", "letter"],
                )
            at = end


def _word_paths(words: DataFrame) -> DataFrame:
    """(id, letters, size, stops) for each word forwards and backwards; stops are the (depth, node) where its trie branches or a word ends."""
    prefixes = words.select("id", "word").mapInArrow(_prefixes, "id long, side byte, depth int, node long, letter int")
    forks = written(prefixes.groupBy("node").agg(F.min("letter").alias("low"), F.max("letter").alias("high")).where("low < high").select("node"), "trie-forks")
    at_fork = prefixes.where("letter > 0").join(forks, "node", "left_semi").unionByName(prefixes.where("letter = 0"))
    stops = at_fork.groupBy("id", "side").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("stops"))
    letters = F.when(F.col("side") == 1, F.reverse("word")).otherwise(F.col("word"))
    return stops.join(words.select("id", "word"), "id").select("id", letters.alias("letters"), F.length("word").alias("size"), "stops")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (id, other) of words one edit apart, each pair both ways; ``words`` has id and word, each once."""
    paths = written(_word_paths(words), "word-paths")
    hop = F.arrays_zip(F.col("stops").alias("here"), F.slice("stops", 2, F.size("stops")).alias("next"))
    hops = paths.select("id", "letters", "size", F.explode(hop).alias("hop")).select(
        "id", "letters", "size", F.col("hop.here.node").alias("node"), F.col("hop.here.depth").alias("depth"), F.col("hop.next.node").alias("child"),
        F.coalesce(F.substring("letters", F.col("hop.here.depth") + 1, F.col("hop.next.depth") - F.col("hop.here.depth")), F.lit("")).alias("label"),
    )
    # An edge without letters marks the end of the word ``found``.
    edges = written(
        hops.groupBy("node", F.substring("label", 1, 1).alias("letter"))
        .agg(F.min("label").alias("label"), F.min("child").alias("child"), F.min(F.when(F.col("child").isNull(), F.col("id"))).alias("found")),
        "trie-edges",
    )

    # States without an edit lie on the word's own path, so all levels start at once.
    start = hops.where((F.col("depth") >= F.floor(F.col("size") / 2)) & (F.col("depth") < F.col("size")))
    start = start.select("id", F.col("node").alias("at"), F.expr("substring(letters, depth + 1)").alias("rest"))
    own, after = F.substring("rest", 1, 1), F.substring("rest", 2, 1)
    replaced = (F.col("letter") > own) & F.expr("startswith(substring(rest, 2), substring(label, 2))")
    dropped = (F.col("letter") == after) & (own != after) & F.expr("startswith(substring(rest, 2), label)")
    left = F.array_compact(F.array(F.when(replaced, F.expr("substring(rest, length(label) + 1)")), F.when(dropped, F.expr("substring(rest, length(label) + 2)"))))
    states = start.join(edges, (F.col("at") == F.col("node")) & (replaced | dropped)).select("id", F.col("child").alias("at"), "found", F.explode(left).alias("rest"))

    follows = (F.col("at") == F.col("node")) & (F.substring("rest", 1, 1) == F.col("letter")) & F.expr("startswith(rest, label)")
    found = None
    while True:
        states = written(states, "trie-states")
        ended = states.where("found is not null").select("id", F.col("found").alias("other"))
        found = ended if found is None else found.unionByName(ended)
        moving = states.where("found is null").select("id", "at", "rest")
        if moving.isEmpty():
            break
        states = moving.join(edges, follows).select("id", F.col("child").alias("at"), "found", F.expr("substring(rest, length(label) + 1)").alias("rest"))
    return found.unionByName(found.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()


def spelling_variants(counts: DataFrame, more_often: int = MORE_OFTEN) -> DataFrame:
    """One row per word of ``counts`` (word, n): word, form, root, n, n_near and form_n.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them, of equal ones the first by code point, if it is at least ``more_often``
    times as frequent; ``root`` is where following the forms ends, the word
    itself if it has none.  Rows without a word are left out, and the counts of a
    repeated word are added up.  Other columns are ignored.
    """
    words = written(
        counts.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")).select(F.xxhash64("word").alias("id"), "word", "n"), "words"
    )
    near = near_words(words.select("id", "word")).join(words.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")), "other")
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best"))
    often = F.col("best.near_n") >= more_often * F.col("n")
    marked = written(
        words.join(best, "id", "left").select(
            "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, F.col("best.near_n")).alias("form_n")
        ),
        "spelling-forms",
    )
    return marked.join(_roots(marked.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) at the end of each chain of forms.  Counts grow at each step, so chains are short and end; every pass doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        reached = written(reached.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "spelling-roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")

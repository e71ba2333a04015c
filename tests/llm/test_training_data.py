"""Mixing of sources, text quality and preference pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from govlens.llm import preferences, quality, source_mix
from tests.llm.helpers import ODD_TEXTS, docs, invented


def expected_targets(sizes, share, ceiling):
    """Targets by source in order, resharing what is cut off until nothing is above its ceiling."""
    weights = {s: source_mix.WEIGHTS[i % 3] for i, s in enumerate(sizes)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        rest = total - sum(fixed.values())
        level = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if level[s] > ceiling * sizes[s]]
        if not over:
            return fixed | level
        fixed |= {s: ceiling * sizes[s] for s in over}


@pytest.mark.parametrize("shard_words", [source_mix.SHARD_WORDS, 3000])
def test_mix_meets_its_targets(spark, shard_words):
    rng = random.Random(9)
    counts = {"a": 90, "b": 30, "c": 8, "d": 60, "é": 3, None: 25}
    rows = [(s, invented(rng, rng.randrange(400))) for s, n in counts.items() for _ in range(n)] + [("a", None), ("empty", ""), ("empty", " ")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, t, s, 1) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, size int")
    found = source_mix.mix_sources(table, shard_words=shard_words).collect()
    again = source_mix.mix_sources(table.repartition(5), shard_words=shard_words).collect()
    assert sorted(found) == sorted(again) and len(found) == len(rows)
    order = ["a", "b", "c", "d", "empty", "é", None]
    words = {s: sum(len((t or "").split()) for of, t in rows if of == s) for s in order}
    targets = expected_targets(words, 1.5, 2)
    taken = dict.fromkeys(order, 0)
    for r in found:
        source = rows[r.doc_id][0]
        assert (r.size, r.source_size) == (len((rows[r.doc_id][1] or "").split()), words[source])
        assert r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    for s in order:
        assert abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 2 * source_mix.BLOCK_WORDS, s
    assert source_mix.mix_sources(table.where("false")).count() == 0
    assert [r.taken for r in source_mix.mix_sources(table.where("source = 'empty'")).collect()] == [0, 0]


def test_drawn_ranges_hold_the_words_taken(spark):
    rng = random.Random(5)
    texts = [f" {invented(rng, rng.randrange(1, 300))}\n" for _ in range(80)]
    table = docs(spark, texts)
    mixed = source_mix.mix_sources(table).join(table.select("doc_id", "text"), "doc_id")
    found = mixed.select("*", source_mix.drawn_texts(F.col("text"), F.col("drawn")).alias("pieces")).collect()
    assert len(found) == 80 and len({r.taken / r.size for r in found}) > 3
    for r in found:
        words = r.text.split()
        expected = [(d.start, words[d.start : d.stop]) for d in r.drawn for _ in range(d.times)]
        assert [(p.start_word, p.text.split()) for p in r.pieces] == expected
        assert sum(len(w) for _, w in expected) == r.taken and all(w for _, w in expected)
        assert max([sum(d.times for d in r.drawn if d.start <= i < d.stop) for i in range(r.size)]) <= 2


def seats_one_by_one(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        won[max(sorted(votes), key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
    return won


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    rng = random.Random(1)
    rows, expected = [], {}
    for group in range(30):
        votes = {p: rng.choice([1, 5, 90, 1000, rng.randrange(1, 5000)]) for p in range(rng.randrange(1, 9))}
        seats = rng.choice([0, 1, 2, 7, 100])
        rows += [(group, p, v, seats) for p, v in votes.items()]
        expected |= {(group, p): n for p, n in seats_one_by_one(votes, seats).items()}
    table = spark.createDataFrame(rows, "g int, party int, votes long, seats long")
    found = {(r.g, r.party): r.quota for r in source_mix.apportion(table, ["g"], "party", "votes", "seats").collect()}
    assert found == expected


def test_quality_is_learned_and_held_out_rows_are_not_used(spark):
    rng = random.Random(2)
    good = [invented(rng, rng.randrange(5, 300)) for _ in range(300)]
    bad = [(invented(rng, 1) + " ") * rng.randrange(30, 200) if i % 2 else "$$$ ".join(invented(rng, 40).split()) for i in range(150)]
    texts = [t for pair in zip(good[::2], good[1::2], bad) for t in pair] + ODD_TEXTS
    table = docs(spark, texts)
    labels = table.where("doc_id < 450").select("doc_id", (F.col("doc_id") % 3 != 2).cast("int").alias("quality"), F.lit(0).alias("text"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = quality.train(table, labels, usable=~held_out)
    lies = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    same = quality.train(table, lies, usable=~held_out)
    assert (net.filters == same.filters).all() and (net.weights == same.weights).all()
    rows = quality.score(table, net).where(held_out | (F.col("doc_id") >= 450)).collect()
    tested = [r for r in rows if r.doc_id < 450]
    assert sum(r.predicted == (r.doc_id % 3 != 2) for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows) and len([r for r in rows if r.doc_id >= 450]) == len(ODD_TEXTS)


def test_quality_without_usable_labels(spark):
    table = docs(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    ones = spark.createDataFrame([(0, 0), (1, None), (9, 1)], "doc_id long, quality int")
    assert [r.predicted for r in quality.score(table, quality.train(table, none)).collect()] == [1, 1]
    assert [r.predicted for r in quality.score(table, quality.train(table, ones)).collect()] == [0, 0]
    assert quality.score(table.where("false"), quality.train(table, ones)).count() == 0


def test_every_byte_is_scored():
    text = b"x" * 5000
    for n in (0, 1, 7, 8, 9, 255, 5000):
        covered = {b for at in quality._chunks(text[:n]).ravel() for b in range(at, at + quality.WIDTH)}
        assert covered >= set(range(n))


def test_preferences(spark):
    # Made-up chat turns.
    talks = {
        1: ([("system", "be kind"), ("user", "hi"), ("assistant", "hello")], [("system", "be kind"), ("user", "hi"), ("assistant", "go away")]),
        2: ([("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")], [("user", "a"), ("assistant", "x"), ("user", "c")]),
        3: ([("user", "same")], [("user", "same")]),
        4: ([("user", None), (None, "q")], [("user", "")]),
        5: ([("user", "only one side")], []),
    }

    def side(k):
        rows = [(p, t, role, text, "z") for p, both in talks.items() for t, (role, text) in enumerate(both[k])]
        return spark.createDataFrame(rows + rows[:2] + [(None, 0, "user", "x", "z")], "pair_id long, turn long, role string, text string, part string")

    found = preferences.format_preferences(side(0), side(1)).collect()
    got = {p: {part: "".join(r.rendered for r in sorted(found, key=lambda r: r.turn) if (r.pair_id, r.part) == (p, part)) for part in ("prompt", "chosen", "rejected")} for p in talks}
    for p, (a, b) in talks.items():
        shown = [[f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in s] for s in (a, b)]
        n = next((i for i, (x, y) in enumerate(zip(*shown)) if x != y), min(map(len, shown)))
        assert got[p] == {"prompt": "".join(shown[0][:n]), "chosen": "".join(shown[0][n:]), "rejected": "".join(shown[1][n:])}
    learned = {(r.pair_id, r.part, r.rendered[r.loss_start : r.loss_stop]) for r in found if r.loss_stop}
    assert learned == {(1, "chosen", "hello<|im_end|>"), (1, "rejected", "go away<|im_end|>"), (2, "chosen", "b<|im_end|>"), (2, "chosen", "d<|im_end|>"), (2, "rejected", "x<|im_end|>")}
    assert preferences.format_preferences(side(0).where("false"), side(1).where("false")).count() == 0


def test_messages_that_share_a_turn_are_all_rendered(spark):
    # Made-up chat turns.
    shared = [(1, 0, "user", "hi"), (1, 1, "user", "are you there"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (2, None, "user", "a"), (2, None, "user", "b")]
    chosen, rejected = (spark.createDataFrame([*shared, (1, 2, "assistant", end)], "pair_id long, turn long, role string, text string") for end in ("good", "bad"))
    found = preferences.format_preferences(chosen, rejected).orderBy("pair_id", "turn", "message", "part").collect()
    assert [(r.pair_id, r.part, r.message, r.rendered.split("\n")[1].removesuffix("<|im_end|>")) for r in found] == [
        (1, "prompt", 0, "hi"), (1, "prompt", 0, "yes"), (1, "prompt", 1, "are you there"), (1, "chosen", 0, "good"), (1, "rejected", 0, "bad"),
        (2, "prompt", 0, "a"), (2, "prompt", 1, "b"),
    ]

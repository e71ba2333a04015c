"""Removal of repeated passages, exact copies and near copies, each against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from govlens.llm import exact_dedup, simhash
from govlens.llm.components import connected_components
from govlens.llm.substring_dedup import remove_repeats
from govlens.llm.tables import written
from tests.llm.helpers import ODD_TEXTS, docs, invented

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(texts, length):
    """Each text without the words of windows that also start in an earlier text."""
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for at in range(len(w) - length + 1):
            first.setdefault(tuple(w[at : at + length]), i)
    out = []
    for i, w in enumerate(words):
        gone = set()
        for at in range(len(w) - length + 1):
            if first[tuple(w[at : at + length])] < i:
                gone.update(range(at, at + length))
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("length,seed_words", [(50, 15), (12, 5)])
def test_repeated_passages_match_brute_force(spark, length, seed_words):
    rng = random.Random(3)
    passages = [invented(rng, n) for n in (49, 50, 51, 80, 200)] + ["tick tock " * 60]
    texts = list(ODD_TEXTS)
    for i in range(60):
        parts = [invented(rng, rng.randrange(40)) for _ in range(3)]
        parts[1:1] = rng.choices(passages, k=rng.randrange(3))
        texts.append("  ".join(parts))
    texts += texts[10:20] + [t.replace("w7 ", "w8 ") for t in texts[20:40]]
    found = {r.doc_id: r for r in remove_repeats(docs(spark, texts), length, seed_words).collect()}
    assert len(found) == len(texts)
    for i, (n, removed, kept) in enumerate(kept_words(texts, length)):
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (n, removed, kept), i
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_rows_that_share_an_id_are_cut_by_their_own_text(spark):
    rng = random.Random(8)
    passage, end = invented(rng, 60), invented(rng, 30)
    rows = [(1, f"{passage} first"), (2, f"{'pad ' * 300}{passage} {end}"), (2, f"second {passage}"), (2, "short"), (2, "short"), (None, passage)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.kept_text) for r in found.collect()) == [
        (0, 60, passage), (1, 61, rows[0][1]), (2, 1, "short"), (2, 1, "short"), (2, 61, "second"), (2, 390, f"{'pad ' * 300}{end}")
    ]


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("false")
    assert remove_repeats(none).count() == 0
    assert exact_dedup.find_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0


def test_exact_copies(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [invented(rng, 30, 4) for _ in range(20)] + ["copy"] * 40 + ["Copy", "copy "]
    texts += texts[8:14]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for capacity, crowded in ((exact_dedup.CAPACITY, exact_dedup.CROWDED_ROWS), (2, 1), (2, 10)):
        found = {r.doc_id: r for r in exact_dedup.find_copies(docs(spark, texts), capacity, crowded).collect()}
        assert len(found) == len(texts)
        for text, ids in groups.items():
            for i in ids:
                digest = hashlib.sha256(text.encode()).hexdigest()
                assert tuple(found[i]) == (i, max(ids), len(ids), i == max(ids), digest)


def test_buckets_split_until_they_fit():
    counts = {0: 5, 1: 5, 2: 5, 7: 40}
    buckets = sorted(exact_dedup.bucket_directory(counts, capacity=10, max_depth=3))
    assert buckets == [(0, 1, 2), (2, 3, 2), (4, 5, 2), (6, 6, 3), (7, 7, 3)]
    assert exact_dedup.bucket_directory({}, 10, 3) == [(0, 7, 0)]


def fingerprint(text):
    import xxhash

    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = invented(rng, 400).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += ["One two three", "one  two\nthree", "É"]
    bits = [fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    expected = components(range(len(texts)), pairs)
    found = simhash.near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{bits[i]:016x}", expected[i]) for i in range(len(texts))}
    assert len(pairs) > 40 and len(found) == len(texts)


def test_every_fingerprint_meets_its_neighbours_at_its_home_anchor():
    rng = np.random.default_rng(2)
    bits = rng.integers(-(2**63), 2**63 - 1, 300)
    _, home = simhash.anchors(bits, 0)
    assert len(home) == len(bits)
    for i, b in enumerate(bits):
        flips = [0, *(1 << int(k) for k in rng.choice(63, 8)), *(1 << int(j) | 1 << int(k) for j, k in rng.choice(63, (30, 2)))]
        near = np.array([b ^ f for f in flips])
        row, anchor = simhash.anchors(near, 2)
        assert set(row[anchor == home[i]]) == set(range(len(near)))


def test_unrelated_fingerprints_hardly_ever_meet():
    bits = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 20_000)
    _, home = simhash.anchors(bits, 0)
    _, copied = simhash.anchors(bits, 2)
    assert np.isin(copied, home).sum() - len(bits) < 15


def test_copied_fingerprints_are_not_broadcast(spark):
    distinct = written(spark.range(1000).select(F.xxhash64("id").alias("bits")), "fingerprints")
    plan = simhash.near_fingerprints(distinct)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 201), (201, 200), (300, 300)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}, 200: 200, 201: 200}

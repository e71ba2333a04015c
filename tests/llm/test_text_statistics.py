"""Spelling variants, the language model and ranked search against plain Python on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from govlens.llm import language_model, ranked_search
from govlens.llm.spelling import spelling_variants, word_counts

# Made-up texts: nulls, empty ones, repeated rows, a very long one, and letters beyond ASCII.
TEXTS = [
    (1, "The cat sat on the mat. The cat ran!"), (2, "a cat, the CAT and the hat"), (3, None), (4, ""), (5, " \t\n "), (2, "a cat, the CAT and the hat"),
    (None, "the hat is on the cat"), (7, "É uma casa É uma rua 日本語 日本語 x2"), (8, "cat " * 40_000 + "hat"), (9, "the mat the mat the mat on the hat of the cat"),
]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "made up", 0) for i, t in texts], "doc_id long, text string, source string, n int")


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(counts: dict[str, int]) -> set[tuple]:
    near = {w: [u for u in counts if one_edit(w, u)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda u: (-counts[u], u), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_spelling_variants_equal_comparing_all_words(spark):
    rnd = random.Random(5)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 7))) for _ in range(400)}
    words |= {"a" * 3000, "a" * 2999, "a" * 1500 + "b" + "a" * 1499, "ab" * 700, "ab" * 699 + "a", "x", "𝒳𝒴", "𝒳"}
    counts = {w: rnd.choice([1, 2, 5, 30, 400, 9000]) for w in words}
    given = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long")
    assert {tuple(r) for r in spelling_variants(given).collect()} == variants_by_hand(counts)


def test_many_words_with_one_beginning(spark):
    counts = {"beginning" + "".join(x): 2 for x in {(a, b, c) for a in "abcdef" for b in "abcdef" for c in "ab"}}
    assert {tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()} == variants_by_hand(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Letters letters LETTERS ÉTUDIANTS étudiants short"), (2, None), (3, ""), (4, "once-written letters2letters " + "filling " * 50_000)]
    found = {tuple(r) for r in word_counts(documents(spark, texts)).collect()}
    assert found == {("letters", 5), ("filling", 50_000)}


def test_no_words_no_variants(spark):
    assert spelling_variants(word_counts(documents(spark, []))).count() == 0


def tokens(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()] + ["</s>"]


def model_by_hand(texts: list[str | None]):
    """p(word | word before it), vocabulary counts."""
    split = [tokens(t) for t in texts]
    counts = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip(["<s>", *t], t))
    before, follow = Counter(w for _, w in pairs), defaultdict(list)
    for (a, _), n in pairs.items():
        follow[a].append(n)
    upper, lower = ((0.0, *language_model.discounts(*[list(c.values()).count(k) for k in (1, 2, 3, 4)])) for c in (pairs, before))
    spare = sum(lower[min(n, 3)] for n in before.values()) / max(len(pairs), 1) if pairs else 1.0

    def p(a: str, w: str) -> float:
        alone = (before[w] - lower[min(before[w], 3)]) / max(len(pairs), 1) + spare / (len(counts) + 1)
        if a not in follow:
            return alone
        n = pairs[a, w]
        return (n - upper[min(n, 3)] + sum(upper[min(m, 3)] for m in follow[a]) * alone) / sum(follow[a])

    return p, counts


@pytest.mark.parametrize("size", [0, 4, len(TEXTS)])
def test_scores_equal_the_model_by_hand(spark, size):
    learned = [t for _, t in TEXTS[:size]]
    p, counts = model_by_hand(learned)
    assert sum(p("the", w) for w in counts) + p("the", "unknown") == pytest.approx(1)
    total = sum(counts.values())
    expected = []
    for doc_id, text in TEXTS:
        split = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in split)
        score = sum(math.log10(p(a, w)) for a, w in zip(["<s>", *split], split))
        expected.append((str(doc_id), len(split), sum(w in counts for w in split), total, pytest.approx(base), pytest.approx(score)))
    model = language_model.train(documents(spark, TEXTS[:size]))
    found = sorted((str(r[0]), *r[1:]) for r in language_model.score(documents(spark), model).collect())
    assert found == sorted(expected, key=lambda r: r[:2])


def ranks_by_hand(texts: list, queries: list, top: int) -> set[tuple]:
    split = [(i, ranked_search.text_terms((t or "").encode())) for i, t in texts]
    split = [s for s in split if s[1]]
    n, total, held = len(split), sum(len(t) for _, t in split), Counter(w for _, t in split for w in set(t))
    rows = set()
    for item, text in queries:
        found = []
        for doc_id, terms in split:
            counts, length = Counter(terms), 75 + (25 * len(terms) * n) // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 12 * length))
                for w, times in Counter(ranked_search.text_terms((text or "").encode())).items() if counts[w]
            )
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        rows |= {(item, at, doc_id, -score) for at, (score, _, doc_id) in enumerate(sorted(found)[:top], 1)}
    return rows


@pytest.mark.parametrize("block_terms, top", [(30, 3), (ranked_search.BLOCK_TERMS, 20)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block_terms, top):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    rnd = random.Random(2)
    words = [f"w{k}" for k in range(60)]
    texts = TEXTS + [(100 + i, " ".join(rnd.choices(words, [1 / (k + 1) for k in range(60)], k=rnd.randint(1, 80)))) for i in range(300)]
    queries = [(1, "The cat's HAT, the cat"), (2, None), (3, ""), (4, "nothing-known"), (5, "w0 w1 w2"), (6, "w0 w58 w59 w59 w40"), (7, " ".join(words)), (8, "日本語 casa")]
    given = spark.createDataFrame([*queries, queries[0], (None, "cat")], "item_id long, text string")
    found = {tuple(r) for r in ranked_search.search(documents(spark, texts), given, top).collect()}
    assert found == ranks_by_hand(texts, queries, top)


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert ranked_search.search(documents(spark, []), queries).count() == 0
    assert ranked_search.search(documents(spark), queries.limit(0)).count() == 0

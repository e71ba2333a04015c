"""Secrets, personal data, licences and benchmark leaks, against Python's own regular expressions and brute force.

All credentials, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from govlens.llm import decontamination, license_scan, personal_data, secret_scan
from govlens.llm.shingles import plain_words, sharing, shingle_hashes
from tests.llm.helpers import ODD_TEXTS, docs, invented

# Made-up credentials.
SECRETS = [
    'password = "hunter2hunter2" and TOKEN:abcdefgh', "password=token:abcdefghij", "api_key='x' Apikey: 12345678=", "secret=abc secret=abcdefgh.1",
    "AKIAABCDEFGHIJKL AKIA123 xAKIA" + "Z9" * 9, "deadbeef" * 4 + " " + "0" * 31 + " é漢" + "a1" * 20, "passwd  :  '" + "q" * 9 + "'" * 3,
    "ghp_" + "g" * 36, "-----BEGIN RSA PRIVATE KEY-----", "sec ret tok en pass word",
]
# Made-up personal data; the cards pass or fail the check digit by chance of these digits.
PERSONS = [
    "mail a.b+c@d-e.example.com, x@y z@w.q_r@s.tt", "é漢 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.0255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "41111111111111111 4111111111111111", "+1 (348) 555-9642. +12 +49-30-1234567890123456 +1-2-3-4-5-6-7-8)", "+1 2 3@4.5 +5 5555 5555 5555 4444", "5" * 4000,
]


def base_secrets(text):
    found = []
    kinds = (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    )
    for rank, (kind, pattern, valid) in enumerate(kinds):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if valid(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def base_persons(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, m.start(), m.end()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m)]


def check(rows, texts, base, kinds):
    assert len(rows) == len(texts)
    for r in rows:
        expected = base(texts[r.doc_id] or "")
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
        assert [r[f"n_{k}"] for k in kinds] == [sum(e[0] == k for e in expected) for k in kinds], texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (r, joined)
        assert set(joined.split(",")) - {""} <= set(r.spans.split(","))


def mixed(pieces, seed):
    rng = random.Random(seed)
    return ODD_TEXTS + pieces + [rng.choice(["", " ", "\n", "x"]).join(rng.choices([*pieces[:-1], *"aé1.-+@ "], k=8)) for _ in range(60)]


def test_secrets(spark):
    texts = mixed(SECRETS, 1)
    rows = secret_scan.secret_report(docs(spark, texts)).collect()
    check(rows, texts, base_secrets, ("assign", "access", "hex"))
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[texts.index(SECRETS[7])] == "github:0:40" and "private_key:0:31" in spans[texts.index(SECRETS[8])]


def test_rows_that_share_an_id_or_have_none_keep_their_own_spans(spark):
    # Made-up credentials and addresses.
    texts = ["password=hunter2hunter2", "my token: abcdefghij", "plain", "write to a.b@c.example", None]
    for doc_id in (7, None):
        table = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
        secrets = secret_scan.secret_report(table).collect()
        assert sorted(r.spans for r in secrets) == ["", "", "", "assign:0:23", "assign:3:20"] and {r.doc_id for r in secrets} == {doc_id}
        persons = personal_data.personal_data_report(table).collect()
        assert sorted(r.spans for r in persons) == ["", "", "", "", "email:9:22"]


def test_texts_with_very_many_matches(spark):
    # Made-up credentials, addresses and numbers, tens of thousands in one text.
    secrets = [" é\n".join(f"token={i:08d}" if i % 2 else f"{i:032x}" for i in range(30_000))]
    check(secret_scan.secret_report(docs(spark, secrets)).collect(), secrets, base_secrets, ("assign", "access", "hex"))
    persons = [" é\n".join((f"n{i}@a.example", f"10.0.{i % 256}.1", f"id-{i}")[i % 3] for i in range(30_000))]
    check(personal_data.personal_data_report(docs(spark, persons)).collect(), persons, base_persons, personal_data.KINDS)


def test_trigram_queries():
    assert secret_scan.trigram_query("(secret|token)=[a-z]+") == [frozenset(["ecr", "cre", "et=", "ret", "sec"]), frozenset(["en=", "ken", "oke", "tok"])]
    assert secret_scan.trigram_query("ab[0-9]cd") is None and secret_scan.trigram_query("(abc)?x") is None


def test_personal_data(spark):
    texts = mixed(PERSONS, 2)
    check(personal_data.personal_data_report(docs(spark, texts)).collect(), texts, base_persons, personal_data.KINDS)


def test_identifiers_of_unknown_format_are_learned_from_their_context(spark):
    rng = random.Random(4)
    # Made-up addresses and membership numbers behind the same words.
    texts = [f"{invented(rng, 20)} please contact me at user{i}@mail.example.com {invented(rng, 5)}" for i in range(30)]
    texts += [f"{invented(rng, 20)} please contact me at member-77{i} now" for i in range(5)]
    texts += [f"{invented(rng, 20)} w1 w2 build-77{i} now" for i in range(5)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, texts)).collect()}
    assert [[s.value for s in rows[i].spans] for i in range(30, 40)] == [[f"member-77{i}"] for i in range(5)] + [[]] * 5


def test_learned_identifiers_reveal_further_patterns(spark):
    rng = random.Random(11)
    # Made-up addresses and numbers; no address stands behind "holder no.".
    texts = [f"{invented(rng, 9)} contact me at user{i}@mail.example.com" for i in range(30)]
    texts += [f"{invented(rng, 9)} contact me at K-77{i} now" for i in range(8)] + [f"{invented(rng, 9)} holder no. K-77{i} now" for i in range(8)]
    texts += [f"{invented(rng, 9)} holder no. Z-{i} now" for i in range(3)]
    rows = {r.doc_id: [s.value for s in r.spans] for r in personal_data.find_personal_data(docs(spark, texts)).collect()}
    assert [rows[i] for i in range(38, 49)] == [[f"K-77{i}"] for i in range(8)] + [[f"Z-{i}"] for i in range(3)]


def test_identifiers_close_together_are_learned(spark):
    # Made-up addresses and numbers.
    texts = [f"Member no. a{i}@mail.example.com card no. b{i}@mail.example.com" for i in range(10)] + ["Member no. A-1001 card no. B-2002"]
    rows = {r.doc_id: {s.value for s in r.spans} for r in personal_data.find_personal_data(docs(spark, texts)).collect()}
    assert rows[10] == {"A-1001", "B-2002"}


def test_licenses(spark):
    rng = random.Random(6)
    notice = license_scan.NOTICES[8][1]
    texts = ODD_TEXTS + [invented(rng, 200) for _ in range(5)]
    first = len(texts)
    texts += [
        f"{invented(rng, 90)} {notice} {invented(rng, 90)}", f"{invented(rng, 33)} {notice.upper().replace(',', '')}", notice.replace("charge", "cost"),
        "Released under the\n# MIT License", "Released under some MIT License.", " ".join(notice.split()[:12]),
        f"{invented(rng, 70)} SPDX-License-Identifier: MIT {invented(rng, 50)}", f"// SPDX-License-Identifier: LGPL-2.1-or-later\n{invented(rng, 50)}",
    ]
    found = license_scan.find_licenses(docs(spark, texts), license_scan.notice_templates(spark)).collect()
    assert {(r.doc_id - first, r.license) for r in found} == {(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "MIT"), (6, "MIT"), (7, "LGPL-2.1")}


def test_related_licenses_are_told_apart(spark):
    rng = random.Random(7)
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
           "either version {} of the License, or (at your option) any later version.")
    bsd = license_scan._BSD.format("* ", "* ")
    cases = [
        ("GPL-2.0", gnu.format("General Public License", "2")), ("GPL-3.0", gnu.format("General Public License", "3")),
        ("AGPL-3.0", gnu.format("Affero General Public License", "3")), ("LGPL-3.0", gnu.format("Lesser General Public License", "3")),
        ("LGPL-2.1", gnu.format("Lesser General Public License", "2.1")), ("MIT", "This project is licensed under the MIT License"),
        ("GPL-2.0", "It is licensed under the GNU General Public License version 2."), ("GPL-1.0-or-later", "It is licensed under the GNU General Public License."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("BSD-2-Clause", bsd + license_scan._BSD_2_END), ("BSD-3-Clause", bsd + license_scan._BSD_3_END.format("* ").replace("the copyright holder", "Example Inc.") + license_scan._BSD_2_END),
        ("ISC", license_scan.NOTICES[21][1]), ("CC0-1.0", license_scan.NOTICES[23][1]),
    ]
    texts = [f"{invented(rng, 30)} {t} {invented(rng, 30)}" for _, t in cases] + [f"{cases[0][1]} {invented(rng, 9)} {cases[5][1]}"]
    found = license_scan.find_licenses(docs(spark, texts), license_scan.notice_templates(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(cases)] + [(len(cases), "GPL-2.0"), (len(cases), "MIT")]


def test_benchmark_leaks(spark):
    rng = random.Random(8)
    items = [invented(rng, n) for n in (12, 30, 45, 60, 60)] + [None, "", "two words", invented(rng, 300)]
    clean = ODD_TEXTS + [invented(rng, 200) for _ in range(20)]
    changed = items[3].split()
    changed[20] = "other"
    half = " ".join(items[4].split()[:30]) + " " + invented(rng, 30)
    leaks = [f"{invented(rng, 50)} {t} {invented(rng, 80)}" for t in (items[0], items[1].upper(), " ".join(changed), half, f"{items[2]} {items[1]}", items[8])]
    benchmark = spark.createDataFrame([(i, t, "more") for i, t in enumerate(items)], "item_id long, text string, lang string")
    found = decontamination.find_leaks(docs(spark, clean + leaks), benchmark).collect()
    n = len(clean)
    assert {(r.doc_id - n, r.item_id) for r in found if r.doc_id >= n} == {(0, 0), (1, 1), (2, 3), (4, 1), (4, 2), (5, 8)}
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id < n} == {(ODD_TEXTS.index("two words"), 7)}
    assert next(r.start_word for r in found if r.doc_id == n) == 50


@pytest.mark.parametrize("near", [5, 20])
def test_block_lookup_finds_all_fingerprints_within_the_radius(spark, near):
    rng = random.Random(near)
    rows = []
    for i in range(200):
        bits = rng.getrandbits(63)
        other = bits
        for b in rng.sample(range(63), near):
            other ^= 1 << b
        rows.append((i, bits, other))
    from pyspark.sql import functions as F

    shared = F.arrays_overlap(decontamination._blocks(F.col("a"), True), decontamination._blocks(F.col("b"), False))
    assert spark.createDataFrame(rows, "i long, a long, b long").where(shared).count() == 200


def test_documents_that_share_a_shingle_are_the_same_by_either_plan(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + [invented(rng, 40, vocabulary=12) for _ in range(60)]
    wanted = docs(spark, [invented(rng, 30, vocabulary=12) for _ in range(9)]).select(F.explode(shingle_hashes(plain_words(F.col("text")))))
    held, joined = ({tuple(map(str, r)) for r in sharing(docs(spark, texts), wanted, limit=limit).collect()} for limit in (10**6, 0))
    assert held == joined and 0 < len(held) < len(texts)

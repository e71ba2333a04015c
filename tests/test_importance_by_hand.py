"""Reports on important, similar and misspelt objects, against plain Python over the same tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from govlens.operators.importance import required_passages
from govlens.operators.near_names import edits, near_terms
from govlens.plans import jobs
from tests.conftest import data_dir
from tests.test_reports_by_hand import FOLDERS, key, read, table_events


def reachable(starts, onward: dict) -> set:
    """Everything that one or more steps lead to from ``starts``."""
    found, left = set(), list(starts)
    while left:
        for n in onward.get(left.pop(), ()):
            if n not in found:
                found.add(n)
                left.append(n)
    return found


@pytest.mark.parametrize("sf", FOLDERS)
def test_importance_solves_the_equations(spark, sf):
    events = {(s, t, e["record_id"]) for s, t, e in table_events(sf) if s != t}
    weight, into = Counter((s, t) for s, t, _ in events), Counter(t for _, t, _ in events)
    keys = sorted({k for edge in weight for k in edge})
    place, n = {k: i for i, k in enumerate(keys)}, len(keys)
    matrix = np.zeros((n, n))
    for (s, t), w in weight.items():
        matrix[place[s], place[t]] += 0.85 * w / into[t]
    for k in keys:
        if not into[k]:
            matrix[:, place[k]] += 0.85 / n
    exact = np.linalg.solve(np.eye(n) - matrix, np.full(n, 0.15 / n))
    live = {key(t) for t in read(sf, "catalog_tables")}
    found = {r.table_key: r for r in jobs.table_importance(spark, data_dir(sf)).collect()}
    assert sorted(found) == keys and sum(r.importance for r in found.values()) == pytest.approx(1)
    assert all(found[k].importance == pytest.approx(exact[place[k]], rel=1e-3) and found[k].is_live == (k in live) for k in keys)


def test_required_passages_equal_removing_each_node(spark):
    rng = random.Random(4)
    for size, count in ((8, 11), (14, 22), (30, 45)):
        edges = {(rng.randrange(size), rng.randrange(size)) for _ in range(count)}
        starts = {0, 1}

        def reached(without=None):
            onward = defaultdict(list)
            for a, b in edges:
                if without not in (a, b):
                    onward[a].append(b)
            begin = starts - {without}
            return begin | reachable(begin, onward)

        expected = {(n, v) for n in reached() for v in reached() if n == v or n not in reached(v)}
        found = required_passages(spark.createDataFrame([(s,) for s in starts], "node long"), spark.createDataFrame(list(edges), "src long, dst long"))
        assert {tuple(r) for r in found.collect()} == expected


def test_choke_points_of_exports(spark):
    folder = data_dir("sf0.001")
    fragments = [t["term"].lower() for t in read("sf0.001", "policy_terms") if t["rule_kind"] == "export_fragment"]
    live, onward = {key(t) for t in read("sf0.001", "catalog_tables")}, defaultdict(set)
    for s, t, _ in table_events("sf0.001"):
        onward[s].add(t)
    keys = set(onward) | {t for ts in onward.values() for t in ts}
    origins = {r.table_key for r in jobs.source_pii_profile(spark, folder).collect() if r.table_key in keys and not any(f in r.table_key for f in fragments)}

    def exports(without=None):
        kept = {s: ts - {without} for s, ts in onward.items() if s != without}
        return {e for e in reachable(origins - {without}, kept) if e in live and any(f in e for f in fragments)}

    expected = {(e, k, k in origins) for k in keys for e in exports() - exports(k) if e != k}
    assert {tuple(r) for r in jobs.export_choke_points(spark, folder).collect()} == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_zero_loss_and_what_inherits_it(spark, sf):
    rows = jobs.pii_type_parity(spark, data_dir(sf)).collect()
    onward, lost = defaultdict(set), defaultdict(list)
    for r in rows:
        onward[r.source_key, r.source_column].add((r.consumer_key, r.consumer_column))
        if r.status == "lost":
            lost[r.consumer_key, r.consumer_column].append(r)
    owners, expected = defaultdict(list), set()
    for t in read(sf, "catalog_tables"):
        owners[key(t)] += [t["table_owner"]] if t["table_owner"] is not None else []
    live = {key(t) for t in read(sf, "catalog_tables")}
    for (table, column), causes in lost.items():
        further = {t for t, _ in reachable([(table, column)], onward)} - {table}
        expected.add((table, column, min(r.consumer_type for r in causes), len({r.source_key for r in causes}), len(further), len(further & live), min(owners[table], default=None)))
    assert {tuple(r) for r in jobs.leading_zero_loss_origins(spark, data_dir(sf)).collect()} == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_near_copies_of_tables(spark, sf):
    created, members = {}, defaultdict(set)
    for t in read(sf, "catalog_tables"):
        created[key(t)] = min([d for d in (t["created"], created.get(key(t))) if d is not None], default=None)
    for c in read(sf, "catalog_columns"):
        kind = None if c["data_type"] is None else c["data_type"].upper()
        kind = "BIGINT" if kind == "LONG" else kind
        members[key(c)].add((None if c["column_name"] is None else c["column_name"].lower(), kind))
    tables = sorted(t for t in created if t in members)
    expected = set()
    for i, a in enumerate(tables):
        for b in tables[i + 1 :]:
            shared = len(members[a] & members[b])
            if shared and shared / len(members[a] | members[b]) >= 0.8:
                first, copy = sorted((a, b), key=lambda t: (created[t] is None, created[t], t))
                expected.add((first, copy, shared))
    assert {(r.original_key, r.copy_key, r.shared_columns) for r in jobs.near_copy_tables(spark, data_dir(sf)).collect()} == expected


def test_edits_and_the_join_agree(spark):
    assert [edits(a, b) for a, b in (("cpf", "cfp"), ("cpf", "cpf"), ("", "ab"), ("ca", "abc"), ("email", "e-mial"))] == [1, 0, 2, 3, 2]
    rng = random.Random(1)
    names, terms = ({"".join(rng.choice("abc_") for _ in range(rng.randint(1, 7))) for _ in range(n)} for n in (150, 20))
    found = near_terms(spark.createDataFrame([(n,) for n in names], "n string"), spark.createDataFrame([(t,) for t in terms], "t string"))
    assert {tuple(r) for r in found.collect()} == {(n, t, edits(n, t)) for n in names for t in terms if edits(n, t) <= 2}


@pytest.mark.parametrize("sf", FOLDERS)
def test_misspelt_columns(spark, sf):
    classes = defaultdict(list)
    for t in read(sf, "policy_terms"):
        if t["rule_kind"] == "column_name" and t["term"] is not None:
            classes[t["term"].lower()] += [t["pii_class"]] if t["pii_class"] else []
    expected = set()
    for table, column in {(key(c), c["column_name"]) for c in read(sf, "catalog_columns") if c["column_name"] is not None}:
        name = column.lower()
        near = [(edits(name, t), t) for t in classes if abs(len(t) - len(name)) <= 2]
        near = [(n, t) for n, t in near if n <= 2 and 2 * n < len(t)]
        if near and name not in classes:
            expected.add((table, column, min(near)[1], min(classes[min(near)[1]], default=None), min(near)[0]))
    assert {tuple(r) for r in jobs.misspelt_identifier_columns(spark, data_dir(sf)).collect()} == expected

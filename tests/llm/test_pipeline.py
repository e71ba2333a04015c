"""The pipeline over a small made-up corpus, and odd rows through every operator."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from govlens.llm import decontamination, exact_dedup, license_scan, personal_data, quality, secret_scan, simhash, source_mix, substring_dedup
from govlens.llm.tables import last_table_kept, written
from govlens.sources.storage import checkpoint_root
from tests.llm.helpers import ODD_TEXTS, docs, invented


def test_each_stage_takes_out_its_own_cases(spark, tmp_path):
    rng = random.Random(12)
    clean = [invented(rng, 300) for _ in range(60)]
    bad = ["$$$ ".join(invented(rng, 60).split()) for _ in range(30)]
    item = invented(rng, 40)
    near = clean[0].split()
    near[150] = "changed"
    cases = [clean[1], " ".join(near), f"{invented(rng, 100)} {item} {invented(rng, 100)}"]
    table = docs(spark, clean + bad + cases).withColumnRenamed("n_chars", "taken")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left, kept = table, []
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path))
        assert name == "mixing sources" or left.columns == table.columns
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    good, copy, near_copy, leak = set(range(60)), 90, 91, 92
    assert kept[0] == good | {copy, near_copy, leak}
    assert kept[1] == kept[0] - {1}  # of identical texts, the larger doc_id stays
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()}
    assert kept[2] == {i for i in kept[1] if groups[i] == i or groups[i] not in kept[1]}
    assert kept[3] == kept[2] - {leak}
    assert kept[4] <= kept[3] and left.where("taken > 2 * size").count() == 0
    drawn, taken = Counter(), {r.doc_id: r.taken for r in left.collect()}
    for r in left.collect():
        words = r.text.split()
        drawn[r.doc_id] += len(words)
        assert (clean + bad + cases)[r.doc_id].split()[r.start_word : r.start_word + len(words)] == words
    assert drawn == taken
    state = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(state.iterdir())
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mix.collect()} == kept[4]
    # Of the tables written on the way only the result is left; Spark looks after its own checkpoints.
    assert [f.name[:14] for f in set(state.iterdir()) - before if not f.name.startswith("rdd-")] == ["mixing-sources"]


def test_an_empty_corpus_gives_an_empty_mix(spark, tmp_path):
    none = docs(spark, [])
    none.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_work_leaves_no_tables(spark):
    state = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(state.iterdir())
    with pytest.raises(RuntimeError), last_table_kept(spark):
        written(spark.range(3), "numbers")
        raise RuntimeError
    assert set(state.iterdir()) == before


def test_rows_without_an_id_or_anything_else_do_no_harm(spark):
    table = docs(spark, ODD_TEXTS).unionByName(
        spark.createDataFrame([(None, None, None, None, None), (None, "same " * 60, "en", None, 3), (None, "same " * 60, "en", None, 3), (3, "again", None, None, 1)], docs(spark, []).schema)
    )
    n = table.count()
    benchmark = spark.createDataFrame([(None, "same " * 60), (1, None)], "item_id long, text string")
    for result in (
        substring_dedup.remove_repeats(table), source_mix.mix_sources(table), exact_dedup.find_copies(table), simhash.near_duplicates(table),
        secret_scan.secret_report(table), personal_data.personal_data_report(table),
        quality.score(table, quality.train(table, table.selectExpr("doc_id", "1 AS quality"))),
    ):
        assert result.count() == n
    assert decontamination.find_leaks(table, benchmark).count() == 0
    assert license_scan.find_licenses(table, license_scan.notice_templates(spark)).count() == 0
    none = table.where("false")
    assert secret_scan.secret_report(none).count() == personal_data.personal_data_report(none).count() == 0
    assert decontamination.find_leaks(none, benchmark).count() == license_scan.find_licenses(none, license_scan.notice_templates(spark)).count() == 0


def test_repeated_ids_keep_their_different_texts(spark):
    table = docs(spark, ["a b", "c", "d"])
    again = table.where("doc_id < 2").unionByName(table.where("doc_id = 1").replace("c", "e")).unionByName(table)
    left = corpus_pipeline.drop_exact_copies(spark, again, "")
    assert left.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(0, "a b"), (1, "c"), (1, "e"), (2, "d")]


def test_documents_without_an_id_are_judged_and_mixed(spark, tmp_path):
    rng = random.Random(3)
    clean, item = [invented(rng, 300) for _ in range(4)], invented(rng, 40)
    near = clean[0].split()
    near[150] = "changed"
    near = next(t for t in (" ".join(near), clean[0] + " ", clean[0].upper()) if simhash.text_fingerprint(t.encode()) == simhash.text_fingerprint(clean[0].encode()))
    leak = f"{invented(rng, 100)} {item} {invented(rng, 100)}"
    rows = [(7, clean[0]), (7, clean[1]), (None, clean[2]), (None, clean[2]), (None, clean[3]), (None, clean[1]), (None, near), (None, leak), (7, leak + " end")]
    left = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks):
        left = stage(spark, left, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(7, clean[0]), (7, clean[1]), (0, clean[2]), (0, clean[3])])
    mixed = corpus_pipeline.mix_to_weights(spark, left, "").collect()
    assert {r.doc_id for r in mixed} == {7, None} and abs(sum(len(r.text.split()) for r in mixed) - 1800) <= 64


def test_leaks_in_documents_without_an_id_are_dropped(spark, tmp_path):
    rng = random.Random(3)
    item, clean = invented(rng, 40), invented(rng, 100)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = spark.createDataFrame([(None, clean), (None, f"{clean} {item}")], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path)).collect()] == [clean]

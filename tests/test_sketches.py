"""Approximate lineage summaries stay inside their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from govlens.operators import lineage
from govlens.plans import jobs
from govlens.sources.schemas import read_table

from conftest import data_dir


def test_consumer_fanout_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {
        r.source_key: r.consumers
        for r in lineage.lineage_fanout(read_table(spark, folder, "table_lineage"), read_table(spark, folder, "catalog_tables")).collect()
    }
    est = {r.source_key: r.consumers_estimate for r in jobs.approx_consumer_fanout(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n == 0:
            assert est[k] == 0
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_top_read_tables_membership_and_ranks(spark):
    folder = data_dir("sf0.01")
    log = read_table(spark, folder, "table_lineage")
    reads = (
        log.where(F.col("source_table_name").isNotNull())
        .select(lineage.source_key().alias("k"), "record_id").distinct().groupBy("k").count().collect()
    )
    exact = {r.k: r["count"] for r in reads}
    top = jobs.approx_top_read_tables(spark, folder).orderBy("rank").collect()
    assert len(top) == min(20, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    listed = {r.source_key for r in top}
    for k, n in exact.items():
        if n > 1.01 * kth:
            assert k in listed
        if n < 0.99 * kth:
            assert k not in listed
    for r in top:
        assert abs(r.reads_estimate - exact[r.source_key]) <= 0.01 * exact[r.source_key]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))

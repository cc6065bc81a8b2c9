"""Loaded feed lines: one store for all jobs, the first arrival of every line, and analyses that include them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from punchcard.plans import ingest, jobs
from punchcard.sources.feeds import PURCHASE_FEED_SCHEMA
from punchcard.sources.store import STORE_TABLES, Store, feed_store
from punchcard.streaming import jobs as streams

D = dt.datetime


def folder_with_feed(spark, tables, deliveries):
    """A data folder whose purchase feed arrives in one file for each delivery, in their order."""
    folder = tempfile.mkdtemp(prefix="punchcard-feed-")
    for table in ("purchases", "menu", "members"):
        os.symlink(f"{tables}/{table}.parquet", f"{folder}/{table}.parquet")
    for rows in deliveries:
        spark.createDataFrame(rows, PURCHASE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/purchase_feed.parquet")
    return folder


def test_the_earliest_copy_counts_in_any_order(spark, sf0001, monkeypatch):
    # Lines made up for the test: the later copy of the first line lands first.
    later = [(1, 1, "C9", "2021-03-01", "1", D(2021, 3, 5)), (1, 2, "C9", "2021-03-01", "1", D(2021, 3, 9))]
    earlier = [(1, 1, "C9", "2021-03-01", "1", D(2021, 3, 1))]
    for files in (1, 256):
        monkeypatch.setattr(streams, "FILES_PER_BATCH", files)
        folder = folder_with_feed(spark, sf0001, [later, earlier])
        loaded = streams.stream_load_purchase_feed(spark, folder).select("line_no", "received_at").collect()
        assert sorted(map(tuple, loaded)) == [(1, D(2021, 3, 1)), (2, D(2021, 3, 9))]
        assert [r["line_no"] for r in streams.stream_late_lines(spark, folder).collect()] == [2]
        assert [(r["lines"], r["customers"]) for r in streams.stream_daily_revenue(spark, folder).collect()] == [(1, 1)]


def test_a_line_is_judged_on_its_earliest_copy_in_any_order(spark, sf0001, monkeypatch):
    # Lines made up for the test.  The later copies land first: one with another customer and product, one damaged,
    # one that is valid although the first delivery was not, and one of a line that never changes.
    day = "2021-03-01"
    later = [(1, 1, "C8", day, "2", D(2021, 3, 2)), (1, 2, "", day, "1", D(2021, 3, 2)),
             (1, 3, "C7", day, "1", D(2021, 3, 2)), (1, 4, "C6", day, "1", D(2021, 3, 2))]
    earlier = [(1, 1, "C9", day, "1", D(2021, 3, 1)), (1, 2, "C9", day, "1", D(2021, 3, 1)), (1, 3, "C7", "?", "1", D(2021, 3, 1))]
    earliest = [(1, 1, "C5", day, "1", D(2021, 2, 28))]
    for files in (1, 256):
        monkeypatch.setattr(streams, "FILES_PER_BATCH", files)
        folder = folder_with_feed(spark, sf0001, [later, earlier, earliest])
        want = [(1, "C5", 1), (2, "C9", 1), (4, "C6", 1)]
        seen = lambda df: sorted(map(tuple, df.select("line_no", "customer_id", "product_id").collect()))
        assert seen(streams.stream_load_purchase_feed(spark, folder)) == want
        assert seen(streams.stream_member_flag(spark, folder)) == want
        assert sorted((r["customer_id"], r["lines"]) for r in streams.stream_customer_spend(spark, folder).collect()) == [
            ("C5", 1), ("C6", 1), ("C9", 1)]
        assert [(r["lines"], r["customers"]) for r in streams.stream_daily_revenue(spark, folder).collect()] == [(3, 3)]
        store = feed_store(spark, folder)
        assert [r["line_no"] for r in store.table("purchase_quarantine").collect()] == [3]
        stored = {t: store.rows(t).count() for t in STORE_TABLES}
        assert seen(ingest.load_purchase_feed(spark, folder)) == want
        assert {t: store.rows(t).count() for t in STORE_TABLES} == stored


def test_running_results_follow_a_correction_that_comes_later(spark, sf0001, monkeypatch):
    # Lines made up for the test.
    folder = folder_with_feed(spark, sf0001, [[(1, 1, "C8", "2021-03-01", "1", D(2021, 3, 2))]])
    assert [r["customer_id"] for r in streams.stream_customer_spend(spark, folder).collect()] == ["C8"]
    assert streams.stream_daily_revenue(spark, folder).count() == 1
    spark.createDataFrame([(1, 1, "C9", "2021-02-01", "1", D(2021, 3, 1))], PURCHASE_FEED_SCHEMA).write.mode(
        "append").parquet(f"{folder}/purchase_feed.parquet")
    assert [r["customer_id"] for r in streams.stream_customer_spend(spark, folder).collect()] == ["C9"]
    assert streams.stream_daily_revenue(spark, folder).count() == 0
    assert [r["customer_id"] for r in streams.stream_late_lines(spark, folder).collect()] == ["C9"]


def test_a_load_reads_only_the_partitions_of_its_own_files(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    # Lines made up for the test: two deliveries far apart.
    for batch in (5, 70_005):
        ingest.load_purchase_lines(spark.createDataFrame(
            [(batch, 1, "C1", "2021-03-01", "1", D(2021, 3, 1))], PURCHASE_FEED_SCHEMA), store)
    assert store.table("loaded_purchases").count() == 2
    of_one = store.rows("loaded_purchases", [70])
    assert [r["batch_id"] for r in of_one.collect()] == [70_005]
    scan = of_one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "file_group" in scan.partitionFilters().mkString() and scan.metrics().apply("numFiles").value() == 1


def test_analyses_can_include_loaded_lines(spark, sf0001):
    folder = folder_with_feed(spark, sf0001, [[(1, 1, "NEW-1", "2021-03-01", "1", D(2021, 3, 1))]])
    ingest.load_purchase_feed(spark, folder)
    assert not jobs.visit_days(spark, folder).where("customer_id = 'NEW-1'").count()
    spark.conf.set("spark.punchcard.loadedLines", "true")
    try:
        assert jobs.visit_days(spark, folder).where("customer_id = 'NEW-1'").count() == 1
    finally:
        spark.conf.unset("spark.punchcard.loadedLines")
    assert streams.stream_load_purchase_feed(spark, folder).count() == 1

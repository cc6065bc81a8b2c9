"""Streaming jobs over a data folder's feeds, run to completion with available-now triggers.

All jobs share one store under the session's checkpoint folder: a feed is loaded
once, and every running result follows the loaded lines from there.  So stopping a job and starting it again resumes
from the recorded progress; rerunning it after all files were processed adds
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from punchcard.sources.store import Store, feed_store
from punchcard.sources.tables import History
from punchcard.streaming import feeds as st


# Delivery files per micro-batch: a backlog is worked off in bounded batches.
FILES_PER_BATCH = 256


def _ingest_purchases(spark: SparkSession, data_dir: str, store: Store) -> None:
    stream = st.feed_stream(spark, data_dir, "purchase_feed", FILES_PER_BATCH)
    st.run_stage(lambda: st.start_purchase_ingest(stream, store))


def stream_load_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchase feed into the store; returns the loaded lines."""
    store = feed_store(spark, data_dir)
    _ingest_purchases(spark, data_dir, store)
    return store.table("loaded_purchases")


def stream_load_member_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enrollment feed into the store; returns the loaded lines."""
    store = feed_store(spark, data_dir)
    stream = st.feed_stream(spark, data_dir, "member_feed", FILES_PER_BATCH)
    st.run_stage(lambda: st.start_member_ingest(stream, store))
    return store.table("loaded_members")


def _running_result(spark: SparkSession, data_dir: str, name: str, sum_up: Callable[[DataFrame], DataFrame], amount: str) -> DataFrame:
    """Load what the feed has new, bring the sums per customer up to date and read them."""
    store = feed_store(spark, data_dir)
    _ingest_purchases(spark, data_dir, store)
    st.run_stage(lambda: st.start_changelog(st.loaded_line_stream(store), sum_up, store, name))
    st.compact_when_long(store, name, st.BY_CUSTOMER)
    return st.current_result(store, name, st.BY_CUSTOMER, amount)


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lines and spend per customer over the purchase feed."""
    menu = History.read(spark, data_dir).menu
    return _running_result(spark, data_dir, "customer_spend", lambda lines: st.running_customer_spend(lines, menu), "spend")


def stream_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running loyalty points per customer over the purchase feed."""
    menu = History.read(spark, data_dir).menu
    return _running_result(spark, data_dir, "loyalty_points", lambda lines: st.running_loyalty_points(lines, menu),
                           "points").drop("lines")


def stream_promotion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running promotion points per member over the purchase feed."""
    h = History.read(spark, data_dir)
    return _running_result(spark, data_dir, "promotion_points",
                           lambda lines: st.running_promotion_points(lines, h.members, h.menu), "points").drop("lines")


def stream_daily_revenue(spark: SparkSession, data_dir: str, allowed_days: int = 2) -> DataFrame:
    """Per order day revenue over the purchase feed; lines arriving too late go to a side table."""
    store = feed_store(spark, data_dir)
    _ingest_purchases(spark, data_dir, store)
    menu = History.read(spark, data_dir).menu
    timely, late = st.on_time(st.loaded_line_stream(store), allowed_days)
    name = "day_customer_revenue"
    st.await_all([st.start_changelog(timely, lambda lines: st.running_day_customer_revenue(lines, menu), store, name),
                  st.start_file_sink(late, store, "late_lines")])
    st.compact_when_long(store, name, st.BY_DAY_AND_CUSTOMER)
    return st.daily_revenue_report(st.current_result(store, name, st.BY_DAY_AND_CUSTOMER, "revenue"))


def stream_late_lines(spark: SparkSession, data_dir: str, allowed_days: int = 2) -> DataFrame:
    """Side output of ``stream_daily_revenue``: the lines set aside as too late."""
    stream_daily_revenue(spark, data_dir, allowed_days)
    return st.without_withdrawn(st.file_sink_rows(feed_store(spark, data_dir), "late_lines", st.LATE_LINES_SCHEMA))


def stream_member_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming purchase line flagged against the members table."""
    store = feed_store(spark, data_dir)
    _ingest_purchases(spark, data_dir, store)
    members = History.read(spark, data_dir).members
    st.run_stage(lambda: st.start_file_sink(st.flagged_lines(st.loaded_line_stream(store), members), store,
                                            "member_flag"))
    return st.without_withdrawn(st.file_sink_rows(store, "member_flag", st.MEMBER_FLAG_SCHEMA)).drop("received_at")

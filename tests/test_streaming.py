"""Streaming jobs: final results equal their reference SQL, and stops, restarts and copies add nothing twice."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from punchcard.plans import ingest
from punchcard.sources.feeds import read_feed
from punchcard.sources.store import Store
from punchcard.sources.tables import History
from punchcard.streaming import feeds as st
from punchcard.streaming import jobs, reference_sql, reference_sql_names
from tests.compare import assert_same_rows
from tests.test_plans import plan_text


@pytest.mark.parametrize("name", reference_sql_names())
def test_stream_final_result_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), reference_sql(name), sf001)


def _split_feed(spark, sf001, target):
    """Write the feed as one file per delivery (batch_id, received_at), like files landing over time."""
    feed = read_feed(spark, f"{sf001}/purchase_feed.parquet", "purchase_feed")
    deliveries = [tuple(r) for r in feed.select("batch_id", "received_at").distinct()
                  .orderBy("received_at", "batch_id").collect()]
    for i, (batch_id, received_at) in enumerate(deliveries):
        (feed.where((F.col("batch_id") == batch_id) & (F.col("received_at") == received_at))
         .coalesce(1).write.parquet(f"{target}/staging/purchase_feed_{i:04d}"))
    return feed, len(deliveries)


def _land(spark, target, i):
    """Land one staged delivery in the watched folder as a single file (a hard link to the staged copy)."""
    src = f"{target}/staging/purchase_feed_{i:04d}"
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(f"{target}/landing", exist_ok=True)
    os.link(os.path.join(src, part), f"{target}/landing/purchase_feed_{i:04d}.parquet")


def test_stream_survives_stop_restart_and_late_copies(spark, sf001, scratch_dir):
    feed, n = _split_feed(spark, sf001, scratch_dir)
    assert n > 3
    store = Store(spark, f"{scratch_dir}/store")
    half = n // 2
    for i in range(half):
        _land(spark, scratch_dir, i)
    st.await_all([st.start_purchase_ingest(st.feed_stream(spark, f"{scratch_dir}/landing", "purchase_feed", 1),
                                           store)])
    first_part = store.table("loaded_purchases").count()
    assert first_part > 0
    # Restart with the same checkpoint after more files (including re-sent copies) arrived.
    for i in range(half, n):
        _land(spark, scratch_dir, i)
    st.await_all([st.start_purchase_ingest(st.feed_stream(spark, f"{scratch_dir}/landing", "purchase_feed", 2),
                                           store)])
    # A third run finds nothing new.
    st.await_all([st.start_purchase_ingest(st.feed_stream(spark, f"{scratch_dir}/landing", "purchase_feed"),
                                           store)])
    expected = Counter(tuple(r) for r in ingest.accepted_purchases(ingest.validate_purchase_lines(feed)).collect())
    got = Counter(tuple(r) for r in store.table("loaded_purchases").collect())
    assert got == expected
    keys = store.table("loaded_purchases").groupBy("batch_id", "line_no").count()
    assert keys.where(F.col("count") > 1).count() == 0
    loaded, quarantined = store.table("loaded_purchases"), store.table("purchase_quarantine")
    assert loaded.join(quarantined, ["batch_id", "line_no"]).count() == 0


def test_replayed_micro_batch_adds_nothing(spark, sf001, scratch_dir):
    feed = read_feed(spark, f"{sf001}/purchase_feed.parquet", "purchase_feed")
    store = Store(spark, f"{scratch_dir}/store")
    ingest.load_purchase_lines(feed, store)
    before = store.table("loaded_purchases").count(), store.table("purchase_quarantine").count()
    ingest.load_purchase_lines(feed, store)
    after = store.table("loaded_purchases").count(), store.table("purchase_quarantine").count()
    assert before == after
    lines = feed.select("batch_id", "line_no").distinct().count()
    assert before[0] + before[1] == lines


def test_store_purchases_gain_exactly_the_loaded_lines(spark, sf001, scratch_dir):
    history = History.read(spark, sf001)
    store = Store(spark, f"{scratch_dir}/store")
    ingest.load_purchase_lines(read_feed(spark, f"{sf001}/purchase_feed.parquet", "purchase_feed"), store)
    loaded = store.table("loaded_purchases")
    assert store.purchases(history).count() == history.purchases.count() + loaded.count()
    assert store.purchases(history).exceptAll(history.purchases).count() == loaded.count()


def test_running_spend_survives_restart_without_double_counting(spark, sf001, scratch_dir):
    feed, n = _split_feed(spark, sf001, scratch_dir)
    menu = History.read(spark, sf001).menu
    store = Store(spark, f"{scratch_dir}/store")

    def run_both():
        st.await_all([st.start_purchase_ingest(st.feed_stream(spark, f"{scratch_dir}/landing", "purchase_feed", 3),
                                               store)])
        st.await_all([st.start_changelog(st.loaded_line_stream(store), lambda lines: st.running_customer_spend(lines, menu),
                                         store, "customer_spend")])

    for i in range(n // 3):
        _land(spark, scratch_dir, i)
    run_both()
    for i in range(n // 3, n):
        _land(spark, scratch_dir, i)
    run_both()
    run_both()
    got = Counter(tuple(r) for r in st.current_result(store, "customer_spend", st.BY_CUSTOMER, "spend").collect())
    lines = ingest.accepted_purchases(ingest.validate_purchase_lines(feed)).withColumn("change", F.lit(1))
    want = Counter((r["customer_id"], r["lines"], r["amount"]) for r in st.running_customer_spend(lines, menu).collect())
    assert got == want


def write_epoch(spark, store, name, epoch, attempt, rows):
    """One epoch of a changelog with rows made up for the test: customer, lines, priced lines, amount."""
    spark.createDataFrame(rows, st.BY_CUSTOMER).write.parquet(
        f"{store.path(f'results/{name}')}/epoch={epoch:012d}/attempt={attempt}")


def spend_now(store, name="spend"):
    return Counter(tuple(r) for r in st.current_result(store, name, st.BY_CUSTOMER, "spend").collect())


def test_changelog_adds_up_epochs_and_counts_replayed_ones_once(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    assert not spend_now(store)
    for attempt in ("aaa", "bbb"):
        write_epoch(spark, store, "spend", 1, attempt, [("A", 1, 1, 10), ("B", 2, 2, 30), ("C", 1, 1, 5), ("D", 2, 1, 7)])
    # A buys more; the only line of C and the only priced one of D are withdrawn.
    write_epoch(spark, store, "spend", 2, "ccc", [("A", 2, 2, 35), ("C", -1, -1, -5), ("D", -1, -1, -7)])
    assert spend_now(store) == Counter([("A", 3, 45), ("B", 2, 30), ("D", 1, None)])


def test_rows_of_an_epoch_never_gather_in_one_task(spark, scratch_dir):
    log = f"{scratch_dir}/store/results/spend/epoch=000000000000/attempt=a"
    spark.createDataFrame([("A", 1, 1, 10)], st.BY_CUSTOMER).write.parquet(log)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the changelog were large
    try:
        plan = plan_text(st.current_result(Store(spark, f"{scratch_dir}/store"), "spend", st.BY_CUSTOMER, "spend"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_changelogs_get_snapshots_that_keep_the_result(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    for epoch, spend in ((0, 10), (1, 10), (2, 15)):
        write_epoch(spark, store, "spend", epoch, "a", [("A", 1, 1, spend)])
    st.compact_when_long(store, "spend", st.BY_CUSTOMER, every=5)
    assert not os.path.exists(store.path("snapshots/spend"))
    st.compact_when_long(store, "spend", st.BY_CUSTOMER, every=3)
    st.compact_when_long(store, "spend", st.BY_CUSTOMER, every=3)
    assert os.listdir(store.path("snapshots/spend")) == ["epoch=000000000002"]
    assert spend_now(store) == Counter([("A", 3, 35)])
    for epoch in (3, 4, 5):
        write_epoch(spark, store, "spend", epoch, "a", [("A", 1, 1, 5), ("B", 1, 1, 1)])
    assert spend_now(store) == Counter([("A", 6, 50), ("B", 3, 3)])
    st.compact_when_long(store, "spend", st.BY_CUSTOMER, every=3)
    assert spend_now(store) == Counter([("A", 6, 50), ("B", 3, 3)])


def test_streams_hold_no_state(spark, sf0001, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    ingest.load_purchase_lines(read_feed(spark, f"{sf0001}/purchase_feed.parquet", "purchase_feed"), store)
    menu = History.read(spark, sf0001).menu
    query = st.start_changelog(st.loaded_line_stream(store), lambda lines: st.running_day_customer_revenue(lines, menu),
                               store, "days")
    st.await_all([query])
    assert query.lastProgress.numInputRows > 0 and query.lastProgress.stateOperators == []

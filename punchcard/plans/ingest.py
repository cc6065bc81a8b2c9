"""Batch loading of the raw feeds: check, convert, quarantine and append once per line.

A line is ``(batch_id, line_no)``.  Copies of a line (a file delivered twice,
or re-sent later) count once, with the earliest ``received_at``.  Valid lines
are converted and appended to the store's loaded lines (and so to the current
``purchases`` or ``members``); invalid lines go to a quarantine table with the
first check they fail.  Both appends skip lines already present, so a rerun or
a restart after a failure never appends a line twice, and the order in which
copies land makes no difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.validation import parse_bigint, parse_day, trim_edges, utc_day, valid_customer_id
from punchcard.session import cut_lineage
from punchcard.sources.feeds import read_feed
from punchcard.sources.store import LINE_KEY, Store, feed_store, file_group

PURCHASE_FIELDS = ("customer_id", "order_date", "product_id")
MEMBER_FIELDS = ("customer_id", "join_date")


def first_copies(feed: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """One row per line with its earliest ``received_at`` and that delivery's text.

    A grouped ``min_by`` is combined map-side, so the shuffle carries at most one
    row per line and partition even when a file was delivered many times.
    """
    return (
        feed.groupBy(*LINE_KEY)
        .agg(F.min("received_at").alias("received_at"),
             F.min_by(F.struct(*fields), F.col("received_at")).alias("text"))
        .select(*LINE_KEY, "received_at", *[F.col(f"text.{f}").alias(f) for f in fields])
    )


def validate_purchase_lines(feed: DataFrame) -> DataFrame:
    """Distinct purchase feed lines with converted values and the first failed check.

    Columns: batch_id, line_no, received_at, raw customer_id/order_date/product_id,
    customer_id_value (trimmed), order_date_value (date), product_id_value (bigint),
    reason (NULL for a valid line, else 'customer_id', 'order_date' or 'product_id').
    """
    lines = first_copies(feed, PURCHASE_FIELDS)
    customer = trim_edges(F.col("customer_id"))
    day = parse_day(trim_edges(F.col("order_date")))
    product = parse_bigint(trim_edges(F.col("product_id")))
    return (
        lines.withColumn("customer_id_value", customer)
        .withColumn("order_date_value", day)
        .withColumn("product_id_value", product)
        .withColumn("reason",
                    F.when(~valid_customer_id(F.col("customer_id_value")), F.lit("customer_id"))
                    .when(F.col("order_date_value").isNull(), F.lit("order_date"))
                    .when(F.col("product_id_value").isNull(), F.lit("product_id")))
    )


def validate_member_lines(feed: DataFrame) -> DataFrame:
    """Distinct enrollment feed lines with converted values and the first failed check.

    Columns: batch_id, line_no, received_at, raw customer_id/join_date,
    customer_id_value, join_date_value, reason (NULL, 'customer_id' or 'join_date').
    """
    lines = first_copies(feed, MEMBER_FIELDS)
    return (
        lines.withColumn("customer_id_value", trim_edges(F.col("customer_id")))
        .withColumn("join_date_value", parse_day(trim_edges(F.col("join_date"))))
        .withColumn("reason",
                    F.when(~valid_customer_id(F.col("customer_id_value")), F.lit("customer_id"))
                    .when(F.col("join_date_value").isNull(), F.lit("join_date")))
    )


def accepted_purchases(validated: DataFrame) -> DataFrame:
    """Valid purchase lines in the loaded shape.

    Columns: batch_id, line_no, customer_id, order_date, product_id, received_at.
    """
    return validated.where(F.col("reason").isNull()).select(
        *LINE_KEY, F.col("customer_id_value").alias("customer_id"), F.col("order_date_value").alias("order_date"),
        F.col("product_id_value").alias("product_id"), "received_at")


def rejected_purchases(validated: DataFrame) -> DataFrame:
    """Invalid purchase lines with their text as delivered and the reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        *LINE_KEY, "received_at", *PURCHASE_FIELDS, "reason")


def accepted_members(validated: DataFrame) -> DataFrame:
    """Valid enrollment lines: batch_id, line_no, customer_id, join_date, received_at."""
    return validated.where(F.col("reason").isNull()).select(
        *LINE_KEY, F.col("customer_id_value").alias("customer_id"), F.col("join_date_value").alias("join_date"),
        "received_at")


def rejected_members(validated: DataFrame) -> DataFrame:
    """Invalid enrollment lines with their text as delivered and the reason."""
    return validated.where(F.col("reason").isNotNull()).select(*LINE_KEY, "received_at", *MEMBER_FIELDS, "reason")


def _load(feed: DataFrame, lines: DataFrame, store: Store, accepted: tuple[str, Callable], rejected: tuple[str, Callable]) -> None:
    """Append the lines of a feed that are new to the store, or known only from a later delivery.

    A line whose earlier delivery lands later is judged anew: what the store held of
    it is withdrawn first, then the right row is appended, to the other table if
    need be.  Every write commits whole lines with their identity, so after a crash
    in between, running the load again completes it and repeats nothing.  Only one
    load at a time may write to a store.

    The new lines are validated once and written to the checkpoint folder, as the
    tables that they were compared with change under way.
    """
    groups = [r[0] for r in feed.select(file_group()).distinct().collect()]
    fresh = cut_lineage(store.news(lines, groups, accepted[0], rejected[0]))
    corrections = fresh.where("known_at is not null")
    if not corrections.isEmpty():
        for table, _ in (accepted, rejected):
            store.withdraw(corrections, groups, table)
    for table, select in (rejected, accepted):
        store.append(select(fresh), table)


def load_purchase_lines(feed: DataFrame, store: Store) -> None:
    """Validate feed rows and append new valid lines and new rejects to the store."""
    _load(feed, validate_purchase_lines(feed), store, ("loaded_purchases", accepted_purchases),
          ("purchase_quarantine", rejected_purchases))


def load_member_lines(feed: DataFrame, store: Store) -> None:
    """Validate enrollment feed rows and append new valid lines and new rejects to the store."""
    _load(feed, validate_member_lines(feed), store, ("loaded_members", accepted_members),
          ("member_quarantine", rejected_members))


def feed_batch_quality(feed: DataFrame) -> DataFrame:
    """Per delivery file: stored rows, deliveries, lines, validation outcomes and late lines.

    A valid line is late when its order day is before the UTC date on which
    the file first arrived.
    Columns: batch_id, deliveries, stored_rows, lines, valid_lines, invalid_lines,
    late_lines, first_received, last_received.
    """
    stored = feed.groupBy("batch_id").agg(
        F.count_distinct("received_at").alias("deliveries"), F.count(F.lit(1)).alias("stored_rows"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    validated = validate_purchase_lines(feed)
    outcomes = validated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("invalid_lines"))
    # Valid lines are counted per (file, order day) before meeting the file's
    # arrival day, so one huge file never gathers its lines in one task.
    valid_days = (validated.where(F.col("reason").isNull())
                  .groupBy("batch_id", "order_date_value").agg(F.count(F.lit(1)).alias("n")))
    late = (valid_days.join(stored.select("batch_id", "first_received"), "batch_id")
            .groupBy("batch_id")
            .agg(F.sum(F.when(F.col("order_date_value") < utc_day(F.col("first_received")), F.col("n"))
                       .otherwise(F.lit(0))).alias("late_lines")))
    return (
        stored.join(outcomes, "batch_id").join(late, "batch_id", "left")
        .select("batch_id", "deliveries", "stored_rows", "lines", "valid_lines", "invalid_lines",
                F.coalesce(F.col("late_lines"), F.lit(0)).cast("long").alias("late_lines"),
                "first_received", "last_received")
    )


# Jobs over a data folder.  Stores live under the session's checkpoint folder.

def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(spark, f"{data_dir.rstrip('/')}/{name}.parquet", name)


def load_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's purchase feed once per line and return the loaded lines.

    Columns: batch_id, line_no, customer_id, order_date, product_id, received_at.
    """
    store = feed_store(spark, data_dir)
    load_purchase_lines(_feed(spark, data_dir, "purchase_feed"), store)
    return store.table("loaded_purchases")


def quarantine_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid purchase feed line with the first check it fails."""
    return rejected_purchases(validate_purchase_lines(_feed(spark, data_dir, "purchase_feed")))


def load_member_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's enrollment feed once per line and return the loaded lines.

    Columns: batch_id, line_no, customer_id, join_date, received_at.
    """
    store = feed_store(spark, data_dir)
    load_member_lines(_feed(spark, data_dir, "member_feed"), store)
    return store.table("loaded_members")


def quarantine_member_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid enrollment feed line with the first check it fails."""
    return rejected_members(validate_member_lines(_feed(spark, data_dir, "member_feed")))


def purchase_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file quality counts of the folder's purchase feed."""
    return feed_batch_quality(_feed(spark, data_dir, "purchase_feed"))

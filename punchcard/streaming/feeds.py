"""Structured Streaming over the delivery feeds.

Two stages, each a streaming query with its own checkpoint:

1. **Ingest.**  Feed files are read as a file stream with the declared schema.
   Each micro-batch is validated and appended to the store's loaded and
   quarantined lines through ``foreachBatch``.  The append skips every line
   already decided, so replaying a micro-batch after a failure, restarting
   after a stop, or receiving a copy of a file days later adds nothing twice.
   The stream's checkpoint records which files were processed.

2. **Running results.**  The store's loaded lines are themselves an
   append-only Parquet table, so they are read as a second file stream that
   carries each line exactly once, together with the lines withdrawn because an
   earlier delivery corrects them.  Every micro-batch is summed up by itself
   and its sums go to a changelog folder per epoch; the current result adds up
   the epochs.  So a stream keeps no state, whatever the number of customers and
   days, and a line counts however late it comes.  Row-level outputs use Spark's
   exactly-once Parquet file sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.points import in_welcome_week, is_bonus_product, promotion_factor
from punchcard.functions.pricing import unit_points, unit_prices
from punchcard.functions.validation import utc_day
from punchcard.operators.relational import dated_members, member_flag
from punchcard.plans.ingest import load_member_lines, load_purchase_lines
from punchcard.sources.feeds import FEED_SCHEMAS
from punchcard.sources.store import LINE_KEY, LOADED_PURCHASES_SCHEMA, Store


def feed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed's Parquet data arriving in ``folder`` as ``<name>*.parquet``.

    Each match may be one file or a folder of part files, whatever their names.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _read_written(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """What a stream has written to ``path``, or None if it has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_purchase_ingest(stream: DataFrame, store: Store, available_now: bool = True):
    """Start the ingest query loading purchase feed lines into the store exactly once."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        load_purchase_lines(batch, store)
    return _run(stream.writeStream.foreachBatch(load), store.path("_checkpoints/purchase_ingest"), available_now)


def start_member_ingest(stream: DataFrame, store: Store, available_now: bool = True):
    """Start the ingest query loading enrollment feed lines into the store exactly once."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        load_member_lines(batch, store)
    return _run(stream.writeStream.foreachBatch(load), store.path("_checkpoints/member_ingest"), available_now)


def loaded_line_stream(store: Store, max_files_per_trigger: int = 1024) -> DataFrame:
    """The store's loaded purchase lines as a stream: every line once with ``change`` 1, and -1 if it is withdrawn."""
    def stream(table: str, change: int) -> DataFrame:
        store.ensure(table)
        rows = (store.spark.readStream.schema(store.stored_schema(table))
                .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(store.path(table)))
        return rows.select(*LOADED_PURCHASES_SCHEMA.fieldNames(), F.lit(change).alias("change"))

    return stream("loaded_purchases", 1).unionByName(stream("loaded_purchases_withdrawn", -1))


def start_changelog(lines: DataFrame, sum_up: Callable[[DataFrame], DataFrame], store: Store, name: str,
                    available_now: bool = True):
    """Write the sums of every micro-batch of lines (see ``running_sums``) as one epoch of a changelog.

    A replayed epoch writes a second attempt folder with the same rows, of which
    readers take one; nothing is ever deleted.
    """
    target = store.path(f"results/{name}")

    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = uuid.uuid4().hex
        sum_up(batch).write.parquet(f"{target}/epoch={epoch_id:012d}/attempt={attempt}")

    return _run(lines.writeStream.foreachBatch(write), store.path(f"_checkpoints/{name}"), available_now)


# What running results add up for each key: lines, those with an amount, and the amount.
SUMS = ("lines", "priced", "amount")


def sums_schema(keys: dict[str, T.DataType]) -> T.StructType:
    """Columns of a changelog: its keys and the sums."""
    return T.StructType([*[T.StructField(k, kind) for k, kind in keys.items()],
                         *[T.StructField(c, T.LongType()) for c in SUMS]])


def running_sums(lines: DataFrame, keys: Sequence[str], amount: Column) -> DataFrame:
    """Sums per key over lines with a ``change`` of 1 or -1."""
    return lines.groupBy(*keys).agg(
        F.sum("change").alias("lines"), F.sum(F.when(amount.isNotNull(), F.col("change")).otherwise(0)).alias("priced"),
        F.sum(amount * F.col("change")).alias("amount"))


def _epochs(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """Rows of a changelog or of its snapshots with their ``epoch``, each epoch from one attempt.

    The attempts, one for each epoch, are sent to every task: meeting them by epoch would
    gather all rows of an epoch in a single task.
    """
    logged = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
    rows = _read_written(spark, logged, path)
    if rows is None:
        return None
    attempts = rows.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(attempts), ["epoch", "attempt"], "left_semi").drop("attempt")


def _total(store: Store, name: str, schema: T.StructType) -> tuple[DataFrame | None, int, int]:
    """All sums of a changelog per key, its newest epoch, and that of the snapshot they start from."""
    log = _epochs(store.spark, schema, store.path(f"results/{name}"))
    if log is None:
        return None, -1, -1
    snapshots = _epochs(store.spark, schema, store.path(f"snapshots/{name}"))
    since = -1
    if snapshots is not None:
        since = snapshots.agg(F.max("epoch")).first()[0]
        log = log.where(F.col("epoch") > since).unionByName(snapshots.where(F.col("epoch") == since))
    newest = log.agg(F.max("epoch")).first()[0]
    keys = [c for c in schema.fieldNames() if c not in SUMS]
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS]), -1 if newest is None else newest, since


def current_result(store: Store, name: str, schema: T.StructType, amount: str) -> DataFrame:
    """Keys, ``lines`` and amount of a changelog, added up from the newest snapshot on.

    The amount is NULL where no line has one; keys whose lines were all withdrawn are left out.
    """
    keys = [c for c in schema.fieldNames() if c not in SUMS]
    total = _total(store, name, schema)[0]
    if total is None:
        total = store.spark.createDataFrame([], schema)
    return total.where("lines > 0").select(*keys, "lines", F.when(F.col("priced") > 0, F.col("amount")).alias(amount))


def compact_when_long(store: Store, name: str, schema: T.StructType, every: int = 100) -> None:
    """Write the sums so far as a snapshot once ``every`` epochs have passed since the last one.

    Run it while the stream is stopped, or at any time: a snapshot only summarises
    epochs that are already committed, and nothing is removed.
    """
    total, newest, since = _total(store, name, schema)
    if total is not None and newest - since >= every:
        total.write.parquet(f"{store.path(f'snapshots/{name}')}/epoch={newest:012d}/attempt={uuid.uuid4().hex}")


def start_file_sink(rows: DataFrame, store: Store, name: str, available_now: bool = True):
    """Append a row-level stream to an exactly-once Parquet file sink."""
    query = rows.writeStream.outputMode("append").format("parquet").option("path", store.path(f"results/{name}"))
    return _run(query, store.path(f"_checkpoints/{name}"), available_now)


def file_sink_rows(store: Store, name: str, schema: T.StructType) -> DataFrame:
    """Rows committed to a file sink (its metadata log hides uncommitted files)."""
    rows = _read_written(store.spark, schema, store.path(f"results/{name}"))
    return store.spark.createDataFrame([], schema) if rows is None else rows


def without_withdrawn(rows: DataFrame) -> DataFrame:
    """Rows of a file sink whose line has not been withdrawn, without ``change``."""
    key = [*LINE_KEY, "received_at"]
    withdrawn = rows.where("change < 0").select(*key)
    return rows.where("change > 0").join(withdrawn, key, "left_anti").select(*[c for c in rows.columns if c != "change"])


# Running results over loaded purchase lines.

BY_CUSTOMER = sums_schema({"customer_id": T.StringType()})
BY_DAY_AND_CUSTOMER = sums_schema({"order_date": T.DateType(), "customer_id": T.StringType()})
LATE_LINES_SCHEMA = T.StructType([*LOADED_PURCHASES_SCHEMA.fields, T.StructField("change", T.IntegerType())])
MEMBER_FLAG_SCHEMA = T.StructType([
    *LOADED_PURCHASES_SCHEMA.fields, T.StructField("join_date", T.DateType()), T.StructField("member_flag", T.StringType()),
    T.StructField("change", T.IntegerType())])


def running_customer_spend(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines and spend per customer, priced from a static menu."""
    return running_sums(lines.join(unit_prices(menu), "product_id", "left"), ["customer_id"], F.col("unit_price"))


def running_loyalty_points(lines: DataFrame, menu: DataFrame, rate: int = 10, multiplier: int = 2,
                           bonus_names: Sequence[str] = ("sushi",)) -> DataFrame:
    """Loyalty points per customer under the named-bonus rule."""
    points = unit_points(menu, rate, multiplier, bonus_names)
    return running_sums(lines.join(points, "product_id", "left"), ["customer_id"], F.col("unit_points"))


def running_promotion_points(lines: DataFrame, members: DataFrame, menu: DataFrame, promo_days: int = 7,
                             rate: int = 10, multiplier: int = 2, bonus_ids: Sequence[int] = (1,)) -> DataFrame:
    """Promotion points per member (welcome week or bonus ids, no cutoff)."""
    doubled = (in_welcome_week(F.col("order_date"), F.col("join_date"), promo_days)
               | is_bonus_product(F.col("product_id"), bonus_ids))
    earned = F.col("unit_price") * F.lit(rate).cast("long") * promotion_factor(doubled, multiplier)
    priced = lines.join(dated_members(members), "customer_id").join(unit_prices(menu), "product_id", "left")
    return running_sums(priced, ["customer_id"], earned)


def on_time(lines: DataFrame, allowed_days: int) -> tuple[DataFrame, DataFrame]:
    """Split lines into on-time and late: late when the order day is more than
    ``allowed_days`` before the UTC day the line first arrived."""
    late = F.col("order_date") < F.date_sub(utc_day(F.col("received_at")), allowed_days)
    return lines.where(~late), lines.where(late)


def running_day_customer_revenue(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines and revenue per (order day, customer), from which a day's distinct customers can be counted."""
    return running_sums(lines.join(unit_prices(menu), "product_id", "left"), ["order_date", "customer_id"], F.col("unit_price"))


def daily_revenue_report(day_customer: DataFrame) -> DataFrame:
    """Per order day: lines, distinct customers and revenue from the per-customer rows."""
    return day_customer.groupBy("order_date").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))


def flagged_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Each streaming line with every members row of its customer, or none, and the member flag."""
    flagged = lines.join(members.select("customer_id", "join_date"), "customer_id", "left").withColumn(
        "member_flag", member_flag(F.col("order_date"), F.col("join_date")))
    return flagged.select(*MEMBER_FLAG_SCHEMA.fieldNames())


def await_all(queries: Sequence, timeout_seconds: int | None = None) -> None:
    """Wait for available-now queries to finish and re-raise their errors."""
    for q in queries:
        q.awaitTermination(timeout_seconds)
        if q.exception() is not None:
            raise q.exception()


def run_stage(start: Callable[[], object]) -> None:
    """Start one available-now query and wait for it."""
    await_all([start()])

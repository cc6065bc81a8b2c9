"""A writable store of loaded feed lines next to a read-only history.

History tables are often large and owned by another job, so loading a feed
never rewrites them.  The store keeps the lines each load accepted in its own
append-only Parquet tables, one row per feed line with the line's identity
``(batch_id, line_no)``.  The current ``purchases`` (``members``) table is the
history plus the loaded lines.

A line counts as its earliest delivery tells it, but deliveries may land in any
order.  When an earlier one turns up, its row is appended and the row it corrects is
noted as withdrawn; readers leave out withdrawn rows, and streams subtract them.

Tables are partitioned by groups of delivery files, so a load compares its lines
with those of its own files and reads nothing older.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.session import checkpoint_root
from punchcard.sources.tables import MEMBERS_SCHEMA, PURCHASES_SCHEMA, History, conform

LINE_KEY = ("batch_id", "line_no")

# Version of the store's folder layout; a new layout starts in a new folder.
STORE_LAYOUT = "v3"

LOADED_PURCHASES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

LOADED_MEMBERS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

PURCHASE_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])

MEMBER_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.StringType()),
    T.StructField("reason", T.StringType()),
])

LINE_SCHEMAS: dict[str, T.StructType] = {
    "loaded_purchases": LOADED_PURCHASES_SCHEMA,
    "purchase_quarantine": PURCHASE_QUARANTINE_SCHEMA,
    "loaded_members": LOADED_MEMBERS_SCHEMA,
    "member_quarantine": MEMBER_QUARANTINE_SCHEMA,
}
STORE_TABLES = LINE_SCHEMAS | {f"{name}_withdrawn": schema for name, schema in LINE_SCHEMAS.items()}

# Delivery files whose lines are stored together, and the column that names the group.
FILES_PER_GROUP = 1000
GROUP = "file_group"


def file_group() -> Column:
    """The group of delivery files that a line is stored with."""
    return F.floor(F.col("batch_id") / FILES_PER_GROUP).cast("long").alias(GROUP)


@dataclass(frozen=True)
class Store:
    """Append-only tables of loaded and quarantined feed lines under one root folder."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def stored_schema(self, table: str) -> T.StructType:
        """The columns of a store table, the group of files last."""
        return T.StructType([*STORE_TABLES[table].fields, T.StructField(GROUP, T.LongType())])

    def ensure(self, table: str) -> None:
        """Create an empty table unless it already exists."""
        empty = self.spark.createDataFrame([], self.stored_schema(table))
        empty.write.mode("ignore").partitionBy(GROUP).parquet(self.path(table))

    def rows(self, table: str, groups: Sequence[int] | None = None) -> DataFrame:
        """All rows of a store table, or only the partitions of some groups of files."""
        self.ensure(table)
        rows = self.spark.read.schema(self.stored_schema(table)).parquet(self.path(table))
        if groups is not None:
            rows = rows.where(F.col(GROUP).isin(list(groups)))
        return rows.select(*STORE_TABLES[table].fieldNames())

    def table(self, table: str, groups: Sequence[int] | None = None) -> DataFrame:
        """The lines of one table as their earliest deliveries tell them."""
        withdrawn = self.rows(f"{table}_withdrawn", groups).select(*LINE_KEY, "received_at")
        return self.rows(table, groups).join(withdrawn, [*LINE_KEY, "received_at"], "left_anti").select(
            *STORE_TABLES[table].fieldNames())

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows in one Spark write."""
        self.ensure(table)
        grouped = conform(rows, STORE_TABLES[table]).withColumn(GROUP, file_group())
        grouped.hint("rebalance", GROUP).write.mode("append").partitionBy(GROUP).parquet(self.path(table))

    def news(self, lines: DataFrame, groups: Sequence[int], *tables: str) -> DataFrame:
        """The lines that no table knows, or knows only from later deliveries; these have ``known_at``."""
        known = [self.rows(table, groups).select(*LINE_KEY, "received_at") for table in tables]
        earliest = reduce(DataFrame.unionByName, known).groupBy(*LINE_KEY).agg(F.min("received_at").alias("known_at"))
        return lines.join(earliest, list(LINE_KEY), "left").where("known_at is null or received_at < known_at")

    def withdraw(self, earlier: DataFrame, groups: Sequence[int], table: str) -> None:
        """Note the rows of ``table`` that an earlier delivery of their line corrects; a second time adds nothing."""
        earlier = earlier.select(*LINE_KEY, F.col("received_at").alias("earlier_at"))
        corrected = self.table(table, groups).join(earlier, list(LINE_KEY)).where("received_at > earlier_at")
        self.append(corrected, f"{table}_withdrawn")

    def purchases(self, history: History) -> DataFrame:
        """History purchases plus every loaded purchase line."""
        loaded = self.table("loaded_purchases")
        return history.purchases.unionByName(conform(loaded, PURCHASES_SCHEMA))

    def members(self, history: History) -> DataFrame:
        """History members plus every loaded enrollment line."""
        loaded = self.table("loaded_members")
        return history.members.unionByName(conform(loaded, MEMBERS_SCHEMA))


def store_for(spark: SparkSession, base: str, data_dir: str, job: str) -> Store:
    """A store under ``base`` dedicated to one data folder and one job.

    The folder name derives from a hash of the data folder's path, so loads
    from different data folders never see each other's lines.
    """
    tag = hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return Store(spark, f"{base.rstrip('/')}/punchcard/{STORE_LAYOUT}/{tag}/{job}")


def feed_store(spark: SparkSession, data_dir: str) -> Store:
    """The store that all batch loads and streams over one data folder share."""
    return store_for(spark, checkpoint_root(spark), data_dir, "feeds")


def current_history(spark: SparkSession, data_dir: str) -> History:
    """The history tables of a data folder, as the analyses read them.

    With ``spark.punchcard.loadedLines`` set to true, purchases and members also hold
    the lines that were loaded from the feeds.
    """
    history = History.read(spark, data_dir)
    if spark.conf.get("spark.punchcard.loadedLines", "false").lower() != "true":
        return history
    store = feed_store(spark, data_dir)
    return replace(history, purchases=store.purchases(history), members=store.members(history))

"""Raw delivery feeds: declared schemas and typed reads.

A feed row is one line of one delivery file.  ``(batch_id, line_no)`` names a
line; a file may be delivered again as an exact copy or re-sent later with
identical lines and a later ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from punchcard.sources.tables import conform

PURCHASE_FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

MEMBER_FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_SCHEMAS = {"purchase_feed": PURCHASE_FEED_SCHEMA, "member_feed": MEMBER_FEED_SCHEMA}


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a feed's Parquet files with its declared schema."""
    return conform(spark.read.schema(FEED_SCHEMAS[name]).parquet(path), FEED_SCHEMAS[name])

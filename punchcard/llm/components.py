"""Connected components of a graph given by its links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_lineage(df: DataFrame, bucketed_by: str | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write a result once to a new folder in shared storage and go on from there.

    A lost executor then costs no more than its own tasks.  The storage is that of
    ``spark.checkpoint.dir``; where a session names none, as in local runs, it is
    a folder beside the warehouse.  Rows that are ``bucketed_by`` a column can later be
    grouped or joined by it without being shuffled.  Parquet is read thousands of rows
    at a time, so rows of several MB need a bound of ``rows_per_file`` to fit into memory.
    """
    spark = df.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}-steps"
    folder = f"{shared.rstrip('/')}/step-{uuid.uuid4().hex}"
    writer = df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file)
    if bucketed_by:
        # Only tables know of buckets; this one is forgotten at once, while its files stay.
        name = f"step_{uuid.uuid4().hex}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer.bucketBy(buckets, bucketed_by).saveAsTable(name, path=folder)
        written = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return written
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _are_stars(links: DataFrame) -> bool:
    """Whether every id has one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").count()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (columns ``a`` and ``b``) is linked with, directly or not.

    Returns ``id`` and ``component`` for every id that occurs with another.  In each
    round every id hands its smallest neighbour to its other neighbours, from the
    larger to the smaller side and back, so paths shrink to stars in a number of
    rounds that grows with the logarithm of their length.  Only reduced rows are
    shuffled to a hub, however many links it has.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.distinct())
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select("b", "low").where("b <> low")
        links = cut_lineage(smaller.union(lowest).toDF("a", "b").distinct())
    return links.union(links.select("b", "b").distinct()).toDF("id", "component")

"""Stored results that nobody needs any more.

Reports and streams only ever add to their storage.  These rules tell which of the
stored pieces can be expired without touching the latest result of any analysis or
stream query.  They only list; removing is left to the owner of the storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _items(listing: DataFrame, *key: str) -> DataFrame:
    """One row per stored item; an item whose marker can't be read counts as incomplete."""
    return listing.groupBy(*key).agg(F.coalesce(F.max("complete"), F.lit(False)).alias("complete"),
                                     F.max("stored_bytes").alias("stored_bytes"))


def _expired(items: DataFrame, name: str, number: str, whole: Column, rule: Column) -> DataFrame:
    """Items for which ``rule`` holds, given ``needed``: the newest number of the name that is ``whole``."""
    needed = items.where(whole).groupBy(name).agg(F.max(number).alias("needed"))
    return items.join(needed, name).where(rule)


def report_retention(report_runs: DataFrame, changelog_epochs: DataFrame) -> DataFrame:
    """Report runs and changelog epochs that may be expired.

    An analysis needs its newest complete result; everything older may go, complete
    or not.  A stream query needs its newest complete snapshot and all changes after
    that epoch.  Newer incomplete items stay, as they may still be being written,
    and so does everything of an analysis or query without a complete result.

    Columns: source ('report_run' or 'changelog_epoch'), name, number, kind, stored_bytes.
    """
    runs = _expired(_items(report_runs, "analysis", "run_id"), "analysis", "run_id", F.col("complete"),
                    F.col("run_id") < F.col("needed"))
    snapshot = F.col("kind") == "snapshot"
    epochs = _expired(_items(changelog_epochs, "query_name", "epoch", "kind"), "query_name", "epoch", F.col("complete") & snapshot,
                      (snapshot & (F.col("epoch") < F.col("needed")))
                      | ((F.col("kind") == "changes") & (F.col("epoch") <= F.col("needed"))))
    return runs.select(F.lit("report_run").alias("source"), F.col("analysis").alias("name"), F.col("run_id").alias("number"),
                       F.lit("result").alias("kind"), "stored_bytes").unionByName(
        epochs.select(F.lit("changelog_epoch").alias("source"), F.col("query_name").alias("name"), F.col("epoch").alias("number"),
                      "kind", "stored_bytes"))

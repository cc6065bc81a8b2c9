"""The loyalty report: run the twelve core analyses and write each to its own table.

Each run writes every analysis under ``<root>/<analysis>/report_run=<run id>``.
Run ids sort by time, and reading a report table returns only its latest
run, so a new run replaces what readers see while earlier runs' files are
left untouched (nothing is deleted; old runs can be expired by a retention
job).  A write only becomes visible when its job commits, so a reader never
sees half of a run's table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.operators import membership, points, purchases
from punchcard.session import checkpoint_root
from punchcard.sources.store import current_history, store_for
from punchcard.sources.tables import History

RUN_COLUMN = "report_run"

# The twelve analyses of the report, in report order, with default parameters.
ANALYSES: dict[str, Callable[[History], DataFrame]] = {
    "customer_spend": lambda h: purchases.customer_spend(h.purchases, h.menu),
    "visit_days": lambda h: purchases.visit_days(h.purchases),
    "first_purchase": lambda h: purchases.first_purchase(h.purchases, h.menu),
    "top_products": lambda h: purchases.top_products(h.purchases, h.menu),
    "favorite_products": lambda h: purchases.favorite_products(h.purchases, h.menu),
    "first_purchase_after_joining": lambda h: membership.first_purchase_after_joining(h.purchases, h.members),
    "last_purchase_before_joining": lambda h: membership.last_purchase_before_joining(h.purchases, h.members),
    "pre_membership_totals": lambda h: membership.pre_membership_totals(h.purchases, h.members, h.menu),
    "loyalty_points": lambda h: points.loyalty_points(h.purchases, h.menu),
    "promotion_points": lambda h: points.promotion_points(h.purchases, h.members, h.menu),
    "flag_member_sales": lambda h: membership.flag_member_sales(h.purchases, h.members, h.menu),
    "rank_member_sales": lambda h: membership.rank_member_sales(h.purchases, h.members, h.menu),
}


def new_run_id() -> str:
    """A run id that sorts after every earlier one (UTC time, then a random suffix)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_report(spark: SparkSession, history: History, root: str, run_id: str | None = None,
                 parallelism: int = 4) -> DataFrame:
    """Write all twelve analyses as one report run and return (analysis, row_count).

    Each analysis is computed from the inputs on its own, and its row count is
    read back from the committed files, so it equals the analysis run alone.
    """
    run_id = run_id or new_run_id()

    def write_one(name: str) -> tuple[str, int]:
        target = f"{root.rstrip('/')}/{name}/{RUN_COLUMN}={run_id}"
        ANALYSES[name](history).write.mode("errorifexists").parquet(target)
        return name, spark.read.parquet(target).count()

    # The analyses are independent jobs; submitting a few at once keeps the
    # cluster busy while small analyses finish their last stages.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(write_one, ANALYSES))
    return spark.createDataFrame(counts, "analysis string, row_count bigint")


def read_report_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest run of one report table."""
    runs = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    latest = runs.select(F.max(RUN_COLUMN)).scalar()
    return runs.where(F.col(RUN_COLUMN) == latest).drop(RUN_COLUMN)


def report_root(spark: SparkSession, data_dir: str) -> str:
    """Where the report over a data folder is written: a store under the checkpoint folder."""
    return store_for(spark, checkpoint_root(spark), data_dir, "loyalty_report").path("tables")


def publish_report(spark: SparkSession, root: str, run_id: str, database: str) -> None:
    """Let the report's tables in ``database`` show one run, in place of what they showed before."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in ANALYSES:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
                  f"SELECT * FROM parquet.`{root.rstrip('/')}/{name}/{RUN_COLUMN}={run_id}`")


def loyalty_report(spark: SparkSession, data_dir: str, database: str = "loyalty_report") -> DataFrame:
    """Run the report over the folder's history tables; returns one row count per analysis.

    Afterwards ``<database>.<analysis>`` holds this run's rows and no others.
    """
    root, run_id = report_root(spark, data_dir), new_run_id()
    counts = write_report(spark, current_history(spark, data_dir), root, run_id)
    publish_report(spark, root, run_id, database)
    return counts

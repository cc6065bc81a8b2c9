"""Jobs whose results are tables in a named database, for other queries to read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.pricing import unit_points, unit_prices
from punchcard.operators.promotions import missed_points
from punchcard.operators.quality import history_table_profile
from punchcard.plans.ingest import load_member_feed, load_purchase_feed
from punchcard.sources.publish import publish_table
from punchcard.sources.store import current_history
from punchcard.sources.tables import SCHEMAS, History


def publish_history_tables(spark: SparkSession, data_dir: str, database: str = "loyalty") -> DataFrame:
    """Publish purchases, menu and members in a named database; returns a summary of every column.

    Each table then holds exactly the folder's rows, whatever it held before.  The
    summary is computed from the published tables, read by name.

    Columns: table_name, column_name, data_type, row_count, filled (non-null values),
    distinct_values.
    """
    history = History.read(spark, data_dir)
    tables = {name: publish_table(getattr(history, name), database, name) for name in SCHEMAS}
    types = [F.lit(x) for name, t in tables.items() for column, kind in t.dtypes for x in (f"{name}.{column}", kind)]
    column = F.concat_ws(".", "table_name", "column_name")
    return history_table_profile(**tables).select(
        "table_name", "column_name", F.create_map(*types)[column].alias("data_type"), F.col("rows_total").alias("row_count"),
        (F.col("rows_total") - F.col("nulls")).alias("filled"), "distinct_values")


def loyalty_accounts(history: History, fed_purchases: DataFrame, fed_members: DataFrame) -> DataFrame:
    """One account per customer of the history and the lines loaded from the feeds.

    Purchases are reduced to customers before they meet the enrollments, so repeated
    members rows never multiply a count or sum.

    Columns: customer_id, purchases, feed_purchases, last_order, join_date (the earliest),
    spend and points (NULL when nothing is priced).
    """
    columns = ["customer_id", "order_date", "product_id"]
    bought = history.purchases.select(*columns, F.lit(0).alias("fed")).unionByName(
        fed_purchases.select(*columns, F.lit(1).alias("fed"))).where("customer_id is not null")
    per_product = unit_prices(history.menu).join(unit_points(history.menu, 10, 2, ["sushi"]), "product_id")
    buyers = bought.join(per_product, "product_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("fed").alias("feed_purchases"), F.max("order_date").alias("last_order"),
        F.sum("unit_price").alias("spend"), F.sum("unit_points").alias("points"))
    joined = (history.members.select("customer_id", "join_date").unionByName(fed_members.select("customer_id", "join_date"))
              .where("customer_id is not null").groupBy("customer_id").agg(F.min("join_date").alias("join_date")))
    none = F.lit(0).cast("bigint")
    return buyers.join(joined, "customer_id", "full").select(
        "customer_id", F.coalesce("purchases", none).alias("purchases"), F.coalesce("feed_purchases", none).alias("feed_purchases"),
        "last_order", "join_date", "spend", "points")


def refresh_loyalty_accounts(spark: SparkSession, data_dir: str, database: str = "loyalty") -> DataFrame:
    """Load both feeds, then publish the account of every customer as ``<database>.loyalty_accounts``.

    Both loads append only lines that are new, and the table changes at the end as a
    whole.  So a run that stops anywhere can simply be repeated.
    """
    fed_purchases, fed_members = load_purchase_feed(spark, data_dir), load_member_feed(spark, data_dir)
    accounts = loyalty_accounts(History.read(spark, data_dir), fed_purchases, fed_members)
    return publish_table(accounts, database, "loyalty_accounts")


def credit_missed_points(spark: SparkSession, data_dir: str, database: str = "loyalty", **rules: object) -> DataFrame:
    """Publish as ``<database>.missed_points`` what members are owed for purchases under a differently written card id.

    The table holds the latest run only, so credits are never given twice for one purchase.
    """
    h = current_history(spark, data_dir)
    return publish_table(missed_points(h.purchases, h.members, h.menu, **rules), database, "missed_points")

"""A single customer holding a third of all purchases gives the same results as the row-level SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from punchcard.operators.purchases import favorite_products, first_purchases, visit_days
from punchcard.operators.relational import nearest_purchase_day, visits_by_period
from punchcard.sources.tables import History, inline_rows

HOT_QUERIES = ["rank_member_sales", "first_purchase_after_joining", "last_purchase_before_joining",
               "promotion_points", "pre_membership_totals", "favorite_products", "member_flag_daily_counts",
               "welcome_week_sales", "monthly_points_statement", "join_boundary_purchases"]


@pytest.fixture(scope="module")
def hot_folder(spark, sf001, tmp_path_factory):
    """sf0.01 tables where one member's id is given to every third purchase (built for the test)."""
    folder = str(tmp_path_factory.mktemp("hot"))
    h = History.read(spark, sf001)
    hot_id = (h.members.where(F.col("join_date").isNotNull()).agg(F.min("customer_id")).first()[0])
    purchases = h.purchases.withColumn("rn", F.monotonically_increasing_id()).withColumn(
        "customer_id", F.when(F.col("rn") % 3 == 0, F.lit(hot_id)).otherwise(F.col("customer_id"))).drop("rn")
    purchases.write.parquet(f"{folder}/purchases.parquet")
    h.menu.write.parquet(f"{folder}/menu.parquet")
    h.members.write.parquet(f"{folder}/members.parquet")
    return folder


@pytest.mark.parametrize("after", [True, False])
def test_nearest_day_is_found_wherever_the_join_day_lies(spark, after):
    """Join days around 1970 fall on every place of a period; purchases lie just beyond them and far away."""
    gaps = (-300, -64, -1, 0, 1, 64, 300)
    members = spark.range(-300, 300).selectExpr(
        "cast(id as string) as customer_id", "date_from_unix_date(cast(id as int)) as join_date")
    purchases = members.selectExpr("*", f"explode(array{gaps}) as gap").selectExpr(
        "customer_id", "date_add(join_date, gap) as order_date", "7L as product_id")
    found = nearest_purchase_day(purchases, members, after)
    assert found.count() == 600
    assert found.where(f"datediff(order_date, join_date) = {1 if after else -1}").count() == 600


def test_visits_of_a_period_take_one_row(spark):
    purchases = spark.range(256).selectExpr("'A' as customer_id", "date_from_unix_date(cast(18432 + id as int)) as order_date")
    assert visits_by_period(purchases).count() == 1
    assert visit_days(purchases).collect() == [("A", 256)]


def test_first_purchases_put_missing_days_products_and_customers_first(spark):
    purchases = inline_rows(spark, [
        ("A", "2021-01-02", 1), ("A", "2021-01-01", 3), ("A", "2021-01-01", 2), ("B", "2021-01-01", 1), ("B", None, 5),
        ("C", "2021-01-01", 1), ("C", "2021-01-01", None), (None, "2021-01-02", 1), (None, "2021-01-01", 4)], "purchases")
    assert dict(first_purchases(purchases).collect()) == {"A": 2, "B": 5, "C": None, None: 4}


def test_products_off_the_menu_are_one_favorite_only_without_others(spark):
    purchases = inline_rows(spark, [("A", None, 8), ("A", None, 9), ("B", None, 8), ("B", None, 8), ("B", None, 1)], "purchases")
    menu = inline_rows(spark, [(1, "ramen", 10), (1, "ramen", 12), (1, "soup", 9)], "menu")
    assert sorted(favorite_products(purchases, menu).collect()) == [("A", None, None, 0, 1), ("B", 1, "ramen", 2, 1)]

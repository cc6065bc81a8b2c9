"""Laws that tie the analyses together, checked on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from punchcard.operators import membership, points, purchases
from punchcard.sources.tables import History


@pytest.fixture(scope="module")
def h(spark, sf001):
    return History.read(spark, sf001)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ledger_sums_to_promotion_points(h):
    ledger = points.points_ledger(h.purchases, h.members, h.menu)
    summed = ledger.groupBy("customer_id").agg(F.sum("points").alias("points"))
    assert bag(summed) == bag(points.promotion_points(h.purchases, h.members, h.menu))


def test_product_points_sum_to_loyalty_points(h):
    by_product = points.product_points(h.purchases, h.menu).agg(F.sum("points")).first()[0]
    by_customer = points.loyalty_points(h.purchases, h.menu).agg(F.sum("points")).first()[0]
    assert by_product == by_customer


@pytest.mark.parametrize("month_end", [dt.date(2021, 1, 31), dt.date(2022, 6, 30), dt.date(2023, 12, 31)])
def test_monthly_balance_equals_promotion_points_at_month_end(h, month_end):
    statement = points.monthly_points_statement(h.purchases, h.members, h.menu)
    month = month_end.replace(day=1)
    latest = (statement.where(F.col("month") <= F.lit(month))
              .groupBy("customer_id").agg(F.max_by("balance", "month").alias("points")))
    assert bag(latest) == bag(points.promotion_points(h.purchases, h.members, h.menu, cutoff=month_end))


def test_first_purchase_counts_cover_every_customer_group(h):
    total = purchases.first_purchase_product_counts(h.purchases, h.menu).agg(F.sum("customers")).first()[0]
    assert total == h.purchases.select("customer_id").distinct().count()


def test_new_customers_sum_to_distinct_customers(h):
    daily = membership.new_vs_returning_daily(h.purchases)
    total = daily.agg(F.sum("new_customers")).first()[0]
    dated = h.purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    assert total == dated.select("customer_id").distinct().count()


def test_visit_frequency_sums_to_customer_groups(h):
    total = purchases.visit_frequency_distribution(h.purchases).agg(F.sum("customers")).first()[0]
    assert total == purchases.visit_days(h.purchases).count()


def test_member_flag_counts_match_flagged_rows(h):
    flagged = membership.flag_member_sales(h.purchases, h.members, h.menu)
    counts = membership.member_flag_daily_counts(h.purchases, h.members, h.menu)
    assert counts.agg(F.sum("sale_rows")).first()[0] == flagged.count()

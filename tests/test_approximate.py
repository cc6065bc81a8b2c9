"""Approximate analyses stay inside their error bounds against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from punchcard.operators import approximate, purchases
from punchcard.sources.tables import History


@pytest.fixture(scope="module")
def history(spark, sf001):
    return History.read(spark, sf001)


def test_daily_distinct_customers_within_five_percent(history):
    est = approximate.approx_daily_distinct_customers(history.purchases)
    exact = (history.purchases.where(F.col("order_date").isNotNull()).groupBy("order_date")
             .agg(F.count_distinct("customer_id").alias("exact")))
    joined = exact.join(est, "order_date", "full")
    assert joined.where(F.col("exact").isNull() | F.col("customers").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("customers") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))))
    assert worst.first()[0] <= 0.05


def test_product_reach_within_five_percent(history):
    est = approximate.approx_product_reach(history.purchases)
    exact = (history.purchases.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.count_distinct("customer_id").alias("exact")))
    joined = exact.join(est, "product_id", "full")
    assert joined.where(F.col("exact").isNull() | F.col("buyers").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("buyers") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))))
    assert worst.first()[0] <= 0.05


def test_spend_percentiles_are_actual_values_near_the_rank(history):
    spends = sorted(r[1] for r in purchases.customer_spend(history.purchases, history.menu)
                    .where(F.col("price").isNotNull()).collect())
    n = len(spends)
    for p, value in approximate.approx_spend_percentiles(history.purchases, history.menu).collect():
        lo = spends[min(max(math.ceil((p - 0.01) * n), 1), n) - 1]
        hi = spends[min(max(math.ceil((p + 0.01) * n), 1), n) - 1]
        assert value in spends
        assert lo <= value <= hi


def test_top_products_heavy_hitters(history):
    got = {r[0]: r[1] for r in approximate.approx_top_products(history.purchases).collect()}
    dated = history.purchases.where(F.col("product_id").isNotNull())
    total = dated.count()
    exact = {r[0]: r[1] for r in dated.groupBy("product_id").count().collect()}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
    for pid, units in got.items():
        assert abs(units - exact[pid]) <= 0.005 * total

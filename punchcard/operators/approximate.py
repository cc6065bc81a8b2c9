"""Approximate counts and percentiles with bounded error.

Distinct counts use HyperLogLog++ sketches and percentiles the Greenwald-Khanna
style sketch behind ``percentile_approx``.  Both are aggregated map-side per
partition and merged, so a group's cost no longer grows with its distinct
values and no group has to be gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.operators.purchases import customer_spend

# Relative standard deviation of the distinct-count sketches; 1% keeps every
# estimate well inside a 5% relative error bound.
DISTINCT_RSD = 0.01

# Accuracy of the percentile sketch: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per non-null order day.  Columns: order_date, customers."""
    return (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))
    )


def approx_product_reach(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per purchased product id.  Columns: product_id, buyers."""
    return (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers"))
    )


def approx_spend_percentiles(purchases: DataFrame, menu: DataFrame,
                             percentiles: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of total spend per customer; each answer is an actual spend.

    Columns: percentile, spend.
    """
    ps = [float(p) for p in percentiles]
    spends = customer_spend(purchases, menu).where(F.col("price").isNotNull())
    sketch = spends.agg(F.percentile_approx("price", ps, accuracy).alias("values"))
    return sketch.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"),
                               F.col("values").alias("spend"))).alias("z")
    ).select(F.col("z.percentile").alias("percentile"), F.col("z.spend").cast("long").alias("spend"))


def approx_top_products(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products bought in at least ``min_share`` of all purchases with a product id.

    Counts per product are combined map-side, so the shuffle carries one row
    per product and partition; the total is a scalar subquery rather than a
    join.  The reported counts are exact, which is within any error bound.
    Columns: product_id, units.
    """
    dated = purchases.where(F.col("product_id").isNotNull())
    total = dated.select(F.count(F.lit(1))).scalar()
    return (
        dated.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= total * F.lit(min_share))
        .select("product_id", F.col("n").cast("double").alias("units"))
    )

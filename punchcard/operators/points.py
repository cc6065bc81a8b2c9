"""Loyalty points: the named-product rule and the members' promotion rule.

``loyalty_points`` gives every customer, member or not, ``rate`` points per
currency unit and ``multiplier`` times that for products whose menu name is a
bonus name.  ``promotion_points`` gives members points up to a cutoff, with a
welcome week starting on the join day and bonus product ids; the bonuses do not
stack and purchases made before joining earn points too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.calendar import month_start
from punchcard.functions.points import in_welcome_week, is_bonus_product, promotion_factor
from punchcard.functions.pricing import long_price, row_points, unit_points, unit_prices
from punchcard.operators.relational import dated_members

DEFAULT_CUTOFF = dt.date(2021, 1, 31)


def loyalty_points(purchases: DataFrame, menu: DataFrame, rate: int = 10, multiplier: int = 2,
                   bonus_names: Sequence[str] = ("sushi",)) -> DataFrame:
    """Points per customer: ``rate`` per currency unit, times ``multiplier`` for bonus names.

    One row per customer id (NULL is a group); NULL when nothing was priced.
    Columns: customer_id, points.
    """
    return (
        purchases.select("customer_id", "product_id")
        .join(unit_points(menu, rate, multiplier, bonus_names), "product_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("unit_points").alias("points"))
    )


def _daily_promotion_totals(purchases: DataFrame, menu: DataFrame, rate: int, multiplier: int,
                            bonus_ids: Sequence[int], cutoff: dt.date | None) -> DataFrame:
    """Per customer and day: points with the bonus on every purchase and without the week bonus.

    ``doubled`` is what the day earns inside a welcome week; ``regular`` is what
    it earns outside one, where only bonus product ids are multiplied.  Reducing
    purchases to this grain before pairing with members rows keeps the pairing
    join to one row per customer and day.
    """
    keep = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    if cutoff is not None:
        keep = keep & (F.col("order_date") <= F.lit(cutoff))
    base = F.col("unit_price") * F.lit(rate).cast("long")
    return (
        purchases.where(keep)
        .join(unit_prices(menu), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum(base * F.lit(multiplier).cast("long")).alias("doubled"),
             F.sum(base * promotion_factor(is_bonus_product(F.col("product_id"), bonus_ids), multiplier))
             .alias("regular"))
    )


def promotion_pairs(purchases: DataFrame, members: DataFrame, menu: DataFrame, cutoff: dt.date | None,
                    promo_days: int, rate: int, multiplier: int, bonus_ids: Sequence[int]) -> DataFrame:
    """Customer days paired with every dated members row, with the points each pair earns.

    Columns: customer_id, order_date, join_date, points.
    """
    daily = _daily_promotion_totals(purchases, menu, rate, multiplier, bonus_ids, cutoff)
    week = in_welcome_week(F.col("order_date"), F.col("join_date"), promo_days)
    return (
        daily.join(dated_members(members), "customer_id")
        .select("customer_id", "order_date", "join_date",
                F.when(week, F.col("doubled")).otherwise(F.col("regular")).alias("points"))
    )


def promotion_points(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                     cutoff: dt.date | None = DEFAULT_CUTOFF, promo_days: int = 7, rate: int = 10,
                     multiplier: int = 2, bonus_ids: Sequence[int] = (1,)) -> DataFrame:
    """Members' points up to an inclusive cutoff, doubled in the welcome week or for bonus ids.

    One row per member customer with a purchase up to the cutoff; NULL when
    nothing was priced.  Columns: customer_id, points.
    """
    return (
        promotion_pairs(purchases, members, menu, cutoff, promo_days, rate, multiplier, bonus_ids)
        .groupBy("customer_id")
        .agg(F.sum("points").alias("points"))
    )


def points_ledger(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                  cutoff: dt.date | None = DEFAULT_CUTOFF, promo_days: int = 7, rate: int = 10,
                  multiplier: int = 2, bonus_ids: Sequence[int] = (1,)) -> DataFrame:
    """Every member purchase up to the cutoff with the promotion points it earns and why.

    Summing ``points`` per customer gives ``promotion_points``.
    Columns: customer_id, order_date, product_id, join_date, price, in_welcome_week,
    is_bonus_product, points.
    """
    keep = F.col("order_date").isNotNull()
    if cutoff is not None:
        keep = keep & (F.col("order_date") <= F.lit(cutoff))
    names = menu.select("product_id", "price")
    week = in_welcome_week(F.col("order_date"), F.col("join_date"), promo_days)
    bonus = is_bonus_product(F.col("product_id"), bonus_ids)
    rows = (
        purchases.where(keep)
        .join(dated_members(members), "customer_id")
        .join(names, "product_id", "left")
        .withColumn("in_welcome_week", week)
        .withColumn("is_bonus_product", bonus)
    )
    earned = (long_price() * F.lit(rate).cast("long")
              * promotion_factor(F.col("in_welcome_week") | F.col("is_bonus_product"), multiplier))
    return rows.select("customer_id", "order_date", "product_id", "join_date", "price",
                       "in_welcome_week", "is_bonus_product", earned.alias("points"))


def monthly_points_statement(purchases: DataFrame, members: DataFrame, menu: DataFrame, promo_days: int = 7,
                             rate: int = 10, multiplier: int = 2, bonus_ids: Sequence[int] = (1,)) -> DataFrame:
    """Promotion points per member and calendar month, with the running balance at month end.

    No cutoff applies; ``balance`` equals ``promotion_points`` with the cutoff
    at that month's last day.  The running sum runs over one row per customer
    and month.  Columns: customer_id, month, month_points, balance.
    """
    monthly = (
        promotion_pairs(purchases, members, menu, None, promo_days, rate, multiplier, bonus_ids)
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("points").alias("month_points"))
    )
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum("month_points").over(running))


def product_points(purchases: DataFrame, menu: DataFrame, rate: int = 10, multiplier: int = 2,
                   bonus_names: Sequence[str] = ("sushi",)) -> DataFrame:
    """Loyalty points earned per menu-side (product_id, product_name) under the named-bonus rule.

    Columns: product_id, product_name, units, points.
    """
    counts = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"))
    rows = menu.where(F.col("product_id").isNotNull()).select("product_id", "product_name", "price")
    per_row = row_points(F.col("price"), F.col("product_name"), rate, multiplier, bonus_names)
    return (
        counts.join(rows, "product_id")
        .groupBy("product_id", "product_name")
        .agg(F.sum("n").alias("units"), F.sum(F.col("n") * per_row).alias("points"))
    )

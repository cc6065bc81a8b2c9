"""What promotion rules cost, and whom they missed.

Both analyses first reduce purchases to one row per customer and day, with the
amount spent and the part of it spent on bonus products; members rows only meet
those, so no card id is too busy for one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.points import in_welcome_week, is_bonus_product
from punchcard.functions.pricing import unit_prices
from punchcard.operators.relational import dated_members

WHITE_SPACE = " \t\r\n"


class Promotion(NamedTuple):
    """Rules under which members collect points."""

    name: str
    cutoff: dt.date | str
    promo_days: int = 7
    bonus_ids: Sequence[int] = ()


PROMOTIONS = (
    Promotion("january", dt.date(2021, 1, 31), 7, [1]),
    Promotion("to_date", dt.date(2023, 12, 31), 7, [1]),
    Promotion("two_weeks", dt.date(2023, 12, 31), 14, [1]),
    Promotion("week_only", dt.date(2023, 12, 31), 7, []),
)


def _daily_spend(purchases: DataFrame, menu: DataFrame, bonuses: Sequence[Sequence[int]]) -> DataFrame:
    """Per customer and day: ``purchases``, ``spend`` (NULL if nothing is priced) and ``bonus_<i>``, spent on those products."""
    named = purchases.where("customer_id is not null and order_date is not null")
    return named.join(unit_prices(menu), "product_id", "left").groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("spend"),
        *[F.coalesce(F.sum(F.when(is_bonus_product(F.col("product_id"), ids), F.col("unit_price"))), F.lit(0)).alias(f"bonus_{i}")
          for i, ids in enumerate(bonuses)])


def _earned(bonus: str, promo_days: int, rate: int, multiplier: int) -> Column:
    week = in_welcome_week(F.col("order_date"), F.col("join_date"), promo_days)
    return rate * (F.col("spend") + (multiplier - 1) * F.when(week, F.col("spend")).otherwise(F.col(bonus)))


def promotion_what_if(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                      scenarios: Sequence[Promotion | tuple] = PROMOTIONS, rate: int = 10, multiplier: int = 2) -> DataFrame:
    """What each scenario's rules would cost, all from one pass over the purchases.

    ``scenarios`` are tuples of a name, the last day that counts, the length of the
    welcome week and the bonus product ids.  A scenario's ``points`` are those of
    ``promotion_points`` under its rules, summed over all customers.

    Columns: scenario, customers (members with a purchase up to the cutoff), points,
    extra_points (those beyond the regular rate); points are NULL when nothing is priced.
    """
    rules = [Promotion(*s) for s in scenarios]
    if not rules:
        raise ValueError("give at least one scenario")
    cutoffs = [F.lit(r.cutoff).cast("date") for r in rules]
    counted = purchases.where(F.col("order_date") <= (F.greatest(*cutoffs) if len(rules) > 1 else cutoffs[0]))
    pairs = _daily_spend(counted, menu, [r.bonus_ids for r in rules]).join(dated_members(members), "customer_id")
    per_customer, totals, rows = [], [], []
    for i, (rule, cutoff) in enumerate(zip(rules, cutoffs)):
        within = F.col("order_date") <= cutoff
        per_customer += [F.max(within.cast("long")).alias(f"customers_{i}"),
                         F.sum(F.when(within, _earned(f"bonus_{i}", rule.promo_days, rate, multiplier))).alias(f"points_{i}"),
                         F.sum(F.when(within, rate * F.col("spend"))).alias(f"regular_{i}")]
        totals += [F.sum(f"{c}_{i}").alias(f"{c}_{i}") for c in ("customers", "points", "regular")]
        rows.append(F.struct(
            F.lit(rule.name).alias("scenario"), F.coalesce(f"customers_{i}", F.lit(0).cast("long")).alias("customers"),
            F.col(f"points_{i}").alias("points"), (F.col(f"points_{i}") - F.col(f"regular_{i}")).alias("extra_points")))
    return pairs.groupBy("customer_id").agg(*per_customer).agg(*totals).select(F.inline(F.array(*rows)))


def plain_customer_id(customer_id: Column) -> Column:
    """The id without white space around it and with a to z as capitals; other letters stay."""
    return F.translate(F.btrim(customer_id, F.lit(WHITE_SPACE)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def missed_points(purchases: DataFrame, members: DataFrame, menu: DataFrame, promo_days: int = 7, rate: int = 10,
                  multiplier: int = 2, bonus_ids: Sequence[int] = (1,)) -> DataFrame:
    """Points that members' purchases would have earned if their card id had been written as at enrollment.

    A purchase is missed when its id belongs to no member as written, but does in its
    plain form.  It counts once, from the earliest join date of that form.

    Columns: customer_id (the plain form), join_date, purchases, points (NULL when nothing is priced).
    """
    enrolled = dated_members(members).where("customer_id is not null")
    joined = enrolled.groupBy(plain_customer_id(F.col("customer_id")).alias("plain")).agg(F.min("join_date").alias("join_date"))
    # Only an id that is not plain, or whose member enrolled under one that is not, can be missed.  These few are
    # taken out first, so that no task adds up the days of all the others.
    plain = plain_customer_id(F.col("customer_id"))
    odd_members = enrolled.where(F.col("customer_id") != plain).select(plain.alias("customer_id")).distinct()
    suspects = purchases.join(odd_members.withColumn("odd", F.lit(True)), "customer_id", "left").where(
        F.col("odd") | (F.col("customer_id") != F.upper(F.btrim("customer_id", F.lit(WHITE_SPACE)))))
    unknown = _daily_spend(suspects, menu, [bonus_ids]).join(enrolled.select("customer_id").distinct(), "customer_id", "left_anti")
    missed = unknown.withColumn("plain", plain).join(joined, "plain")
    return missed.groupBy(F.col("plain").alias("customer_id"), "join_date").agg(
        F.sum("purchases").alias("purchases"), F.sum(_earned("bonus_0", promo_days, rate, multiplier)).alias("points"))

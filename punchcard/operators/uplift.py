"""Whether joining the loyalty program raises spending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.pricing import unit_prices
from punchcard.operators.modeling import WALK_IN_IDS


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def membership_uplift(purchases: DataFrame, members: DataFrame, menu: DataFrame, months: int = 3,
                      first_month: dt.date = dt.date(2021, 1, 1), last_month: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Change of joiners' spend around their join month, next to that of non-members over the same months.

    A customer's change is their spend in the ``months`` calendar months after the join
    month minus that in as many months before it.  Only customers who bought something
    before count.  Joiners join in the month of their earliest join date; non-members
    have no members row at all and are compared for every join month.

    Purchases are first reduced to one row per customer and month.  Each such row
    belongs to the windows of at most ``2 * months`` join months, so windows move with
    the join month without joining customers to months, and all of a customer's
    windows are summed up where their months are.

    Columns: join_month, joiners, non_members, joiner_change, non_member_change, uplift,
    full_windows (whether both windows lie between ``first_month`` and ``last_month``).
    """
    named = F.col("customer_id").isNotNull()
    enrolled = members.where(named).groupBy("customer_id").agg(_month_number(F.min("join_date")).alias("joined"), F.lit(True).alias("is_member"))
    monthly = (purchases.where(named & F.col("order_date").isNotNull())
               .join(unit_prices(menu), "product_id", "left")
               .groupBy("customer_id", _month_number(F.col("order_date")).alias("month"))
               .agg(F.coalesce(F.sum("unit_price"), F.lit(0)).alias("spend")))
    customers = monthly.join(enrolled, "customer_id", "left").where(
        F.col("joined").isNotNull() | (F.col("is_member").isNull() & ~F.col("customer_id").isin(*WALK_IN_IDS)))

    # A month lies before the join months that follow it, and after those that precede it.
    distance = F.explode(F.array(*[F.lit(d) for d in range(-months, months + 1) if d]))
    windows = customers.select("customer_id", "joined", "month", "spend", distance.alias("distance")).select(
        "customer_id", "joined", "spend", (F.col("month") + F.col("distance")).alias("join_month"), (F.col("distance") > 0).alias("before"))
    changes = (windows.where("joined is null or joined = join_month")
               .repartition("customer_id").groupBy("customer_id", "joined", "join_month")
               .agg(F.max("before").alias("counts"), F.sum(F.when(F.col("before"), -F.col("spend")).otherwise(F.col("spend"))).alias("change"))
               .where("counts"))

    is_joiner = F.col("joined").isNotNull()
    both = changes.groupBy("join_month").agg(
        F.count_if(is_joiner).alias("joiners"), F.count_if(~is_joiner).alias("non_members"),
        F.avg(F.when(is_joiner, F.col("change"))).alias("joiner_change"),
        F.avg(F.when(~is_joiner, F.col("change"))).alias("non_member_change")).where("joiners > 0")
    month = F.col("join_month")
    first, last = (d.year * 12 + d.month - 1 for d in (first_month, last_month))
    return both.select(
        F.make_date((month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("join_month"),
        "joiners", "non_members", "joiner_change", "non_member_change",
        (F.col("joiner_change") - F.col("non_member_change")).alias("uplift"),
        month.between(first + months, last - months).alias("full_windows"))

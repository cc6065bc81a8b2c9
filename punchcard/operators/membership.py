"""Membership analyses: purchases around enrollment and member status per sale.

The join day is treated differently by different questions, on purpose:

* purchases strictly after joining    -- ``first_purchase_after_joining``
* purchases strictly before joining   -- ``last_purchase_before_joining``, ``pre_membership_totals``
* member sale from the join day on    -- ``flag_member_sales``, ``rank_member_sales`` and the rest

A members row with a NULL date never makes a purchase a member sale, and a
customer with several members rows is paired with each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.calendar import month_start, months_since
from punchcard.operators.relational import (
    customer_days,
    dated_members,
    enrollments,
    member_flag,
    nearest_purchase_day,
    priced,
    purchase_lines,
    purchases_around_joining,
)


def first_purchase_after_joining(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases on each member's earliest purchase day strictly after joining, ties kept.

    Columns: customer_id, order_date, join_date, product_id, rank_order.
    """
    return nearest_purchase_day(purchases, members, after=True)


def last_purchase_before_joining(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases on each member's latest purchase day strictly before joining, ties kept.

    Columns: customer_id, order_date, join_date, product_id, rank_order.
    """
    return nearest_purchase_day(purchases, members, after=False)


def pre_membership_totals(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member, distinct products bought and amount spent before joining.

    Each purchase pairs with every members row whose join date is after the
    order; the amount adds once per pair and per matching menu row, while
    ``total_items`` counts distinct purchased product ids, on the menu or not.
    Purchases made before joining are reduced to (customer, day, product) lines before pairing.
    Columns: customer_id, total_items, total_amount.
    """
    lines = purchase_lines(purchases_around_joining(purchases, members, after=False), menu)
    return (
        lines.join(dated_members(members), "customer_id")
        .where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("total_items"),
             F.sum(F.col("units") * F.col("unit_price")).alias("total_amount"))
    )


def _sale_rows(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Each purchase joined to every members row of its customer, or to none."""
    return purchases.join(members.select("customer_id", "join_date"), "customer_id", "left")


def flag_member_sales(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase with join date, menu name and price, flagged 'Y' when a member that day.

    Each purchase joins every members row of its customer and every menu row
    of its product, or none, so rows only multiply, never vanish.
    Columns: customer_id, order_date, product_id, join_date, product_name, price, member_flag.
    """
    names = menu.select("product_id", "product_name", "price")
    return (
        _sale_rows(purchases, members)
        .join(names, "product_id", "left")
        .select("customer_id", "order_date", "product_id", "join_date", "product_name", "price",
                member_flag(F.col("order_date"), F.col("join_date")).alias("member_flag"))
    )


def member_sale_ranks(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Date rank of member sales per customer and day.

    The rank of a day is 1 plus the number of member sale rows of the customer
    on strictly earlier days, so same-day rows share a rank and the next day
    skips past them (1, 1, 3).  Purchases made since joining are counted per
    customer and day before they are paired with ``members``, so a very active
    customer brings one row per calendar day to that join.
    Columns: customer_id, order_date, member_flag ('Y'), ranking.
    """
    listed = menu.groupBy("product_id").agg(F.count(F.lit(1)).alias("menu_rows"))
    days = (
        purchases_around_joining(purchases, members, after=True)
        .join(listed, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum(F.coalesce("menu_rows", F.lit(1))).alias("sale_rows"))
    )
    y_days = (
        days.join(members.select("customer_id", "join_date"), "customer_id")
        .where(F.col("order_date") >= F.col("join_date"))
        .groupBy("customer_id", "order_date").agg(F.sum("sale_rows").alias("y_rows"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    return y_days.select(
        "customer_id", "order_date", F.lit("Y").alias("member_flag"),
        (F.coalesce(F.sum("y_rows").over(earlier), F.lit(0)) + 1).cast("int").alias("ranking"))


def rank_member_sales(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every flagged sale with the date rank of member sales; NULL for non-member rows.

    Non-member rows never use up ranks.  Ranks are computed at the customer-day
    grain and joined back on (customer_id, order_date), so one very active
    customer is spread over its days instead of sorted in a single task.
    Columns: customer_id, order_date, product_name, price, member_flag, ranking.
    """
    flagged = flag_member_sales(purchases, members, menu)
    columns = ["customer_id", "order_date", "product_name", "price", "member_flag", "ranking"]
    is_member_sale = F.col("member_flag") == "Y"
    ranked = (
        flagged.where(is_member_sale)
        .join(member_sale_ranks(purchases, members, menu).drop("member_flag"), ["customer_id", "order_date"])
        .select(*columns)
    )
    # Non-member rows (walk-ins among them) take no part in the ranking.
    unranked = flagged.where(~is_member_sale).withColumn("ranking", F.lit(None).cast("int")).select(*columns)
    return ranked.unionByName(unranked)


def pre_post_join_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member, sale rows and spend before joining versus from the join day on.

    Rows are those of ``flag_member_sales`` that found a members row; counts
    include the multiplication by repeated members and menu rows.
    Columns: customer_id, pre_rows, pre_spend, post_rows, post_spend.
    """
    lines = purchase_lines(purchases, menu)
    post = F.col("order_date") >= F.col("join_date")
    rows = F.col("units") * F.coalesce(F.col("menu_rows"), F.lit(1))
    spend = F.col("units") * F.col("unit_price")
    return (
        lines.join(members.select("customer_id", "join_date"), "customer_id")
        .withColumn("is_post", F.coalesce(post, F.lit(False)))
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum(F.when(~F.col("is_post"), rows)), F.lit(0)).alias("pre_rows"),
             F.sum(F.when(~F.col("is_post"), spend)).alias("pre_spend"),
             F.coalesce(F.sum(F.when(F.col("is_post"), rows)), F.lit(0)).alias("post_rows"),
             F.sum(F.when(F.col("is_post"), spend)).alias("post_spend"))
    )


def _day_totals(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per customer and day: purchases and spend priced from the menu."""
    return (
        priced(purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()), menu)
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("unit_price").alias("spend"))
    )


def welcome_week_sales(members: DataFrame, purchases: DataFrame, menu: DataFrame, promo_days: int = 7) -> DataFrame:
    """Per enrollment, purchases and spend in the welcome week starting on the join day.

    The week is expanded into its ``promo_days`` days, which turns the date-range
    match into an equi-join on (customer_id, order_date) against day totals.
    Columns: customer_id, join_date, week_purchases, week_spend.
    """
    days = enrollments(members).withColumn(
        "order_date", F.explode(F.sequence(F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1))))
    return (
        days.join(_day_totals(purchases, menu), ["customer_id", "order_date"], "left")
        .groupBy("customer_id", "join_date")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("week_purchases"), F.sum("spend").alias("week_spend"))
    )


def join_boundary_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per enrollment: last purchase day before joining, join-day purchases, first day after.

    A missing day gives a NULL date and a count of 0.
    Columns: customer_id, join_date, last_before, before_count, join_day_count, first_after, after_count.
    """
    days = customer_days(purchases)
    od, jd = F.col("order_date"), F.col("join_date")
    day = F.struct(od.alias("d"), F.col("units").alias("n"))
    agg = (
        enrollments(members).join(days, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(F.max(F.when(od < jd, day)).alias("before"),
             F.sum(F.when(od == jd, F.col("units"))).alias("on_day"),
             F.min(F.when(od > jd, day)).alias("after"))
    )
    return agg.select(
        "customer_id", "join_date",
        F.col("before.d").alias("last_before"), F.coalesce(F.col("before.n"), F.lit(0)).alias("before_count"),
        F.coalesce(F.col("on_day"), F.lit(0)).alias("join_day_count"),
        F.col("after.d").alias("first_after"), F.coalesce(F.col("after.n"), F.lit(0)).alias("after_count"))


def enrollments_by_month(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Enrollments per join month, distinct customers, and how many bought on or after joining.

    Columns: month, enrollments, customers, active.
    """
    last_order = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    )
    active = F.coalesce(F.col("last_order") >= F.col("join_date"), F.lit(False))
    return (
        enrollments(members).join(last_order, "customer_id", "left")
        .groupBy(month_start(F.col("join_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("enrollments"), F.count_distinct("customer_id").alias("customers"),
             F.sum(F.when(active, 1).otherwise(0)).cast("long").alias("active"))
    )


def cohort_spend(members: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Spend by join-month cohort and calendar months since joining, from the join day on.

    Columns: cohort, months_since, customers, purchases, spend.
    """
    od, jd = F.col("order_date"), F.col("join_date")
    return (
        enrollments(members).join(_day_totals(purchases, menu), "customer_id")
        .where(od >= jd)
        .groupBy(month_start(jd).alias("cohort"), months_since(jd, od).alias("months_since"))
        .agg(F.count_distinct("customer_id").alias("customers"), F.sum("units").alias("purchases"),
             F.sum("spend").alias("spend"))
    )


def member_flag_daily_counts(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per order day and member flag: flagged sale rows, distinct customers and spend.

    Counts follow the rows of ``flag_member_sales``, including the
    multiplication by repeated members and menu rows.
    Columns: order_date, member_flag, sale_rows, customers, spend.
    """
    lines = purchase_lines(purchases, menu)
    return (
        _sale_rows(lines, members)
        .withColumn("member_flag", member_flag(F.col("order_date"), F.col("join_date")))
        .groupBy("order_date", "member_flag")
        .agg(F.sum(F.col("units") * F.coalesce(F.col("menu_rows"), F.lit(1))).alias("sale_rows"),
             F.count_distinct("customer_id").alias("customers"),
             F.sum(F.col("units") * F.col("unit_price")).alias("spend"))
    )


def new_vs_returning_daily(purchases: DataFrame) -> DataFrame:
    """Per order day, buyers split into first-time and returning customers.

    Columns: order_date, customers, new_customers, returning_customers.
    """
    days = customer_days(purchases).select("customer_id", "order_date")
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("first_day"))
    is_new = F.when(F.col("order_date") == F.col("first_day"), 1).otherwise(0)
    return (
        days.join(first, "customer_id")
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum(is_new).cast("long").alias("new_customers"))
        .withColumn("returning_customers", F.col("customers") - F.col("new_customers"))
    )


def members_without_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members whose id matches no purchase exactly, with row count and earliest join date.

    Columns: customer_id, member_rows, join_date.
    """
    buyers = purchases.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (
        members.where(F.col("customer_id").isNotNull())
        .join(buyers, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("member_rows"), F.min("join_date").alias("join_date"))
    )


__all__ = [
    "cohort_spend", "enrollments_by_month", "first_purchase_after_joining", "flag_member_sales",
    "join_boundary_purchases", "last_purchase_before_joining", "member_flag_daily_counts",
    "member_sale_ranks", "members_without_purchases", "new_vs_returning_daily", "pre_membership_totals",
    "pre_post_join_spend", "rank_member_sales", "welcome_week_sales",
]


def cohort_retention(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Share of each join-month cohort still buying in each calendar month since joining.

    Enrollments are distinct (customer_id, join_date) pairs with both values;
    a customer belongs to the cohort of each of its enrollments.  For every
    month from the join month on with at least one purchase on or after the
    join day, ``active`` counts the cohort's distinct customers who bought that
    month and ``retention`` divides it by the cohort's distinct customers.
    Columns: cohort, months_since, cohort_customers, active, retention.
    """
    enrolled = enrollments(members).withColumn("cohort", month_start(F.col("join_date")))
    sizes = enrolled.groupBy("cohort").agg(F.count_distinct("customer_id").alias("cohort_customers"))
    # The last purchase day of a month tells whether any of that month's is on or after the join day.
    last_days = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.max("order_date").alias("last_day"))
    )
    active = (
        enrolled.join(last_days, "customer_id")
        .where(F.col("last_day") >= F.col("join_date"))
        .groupBy("cohort", months_since(F.col("join_date"), F.col("month")).alias("months_since"))
        .agg(F.count_distinct("customer_id").alias("active"))
    )
    return (
        active.join(sizes, "cohort")
        .select("cohort", "months_since", "cohort_customers", "active",
                (F.col("active") / F.col("cohort_customers")).alias("retention"))
    )

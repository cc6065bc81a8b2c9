"""Purchase analyses: spend, visits, first items, best sellers and favorites.

Every function takes DataFrames with the history schemas (ids may be string
or integer) and returns a lazy DataFrame.  Purchases are a bag, so identical
rows always count separately; a product id repeated on the menu prices or
counts a purchase once per menu row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.calendar import month_start
from punchcard.functions.pricing import unit_points, unit_prices
from punchcard.operators.relational import possible_matches, priced, visits_by_period


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total amount each customer spent, pricing every purchase from the menu.

    One row per customer id (NULL is a group).  ``price`` is NULL for a
    customer with nothing priced.  Columns: customer_id, price.
    """
    return (
        priced(purchases.select("customer_id", "product_id"), menu)
        .groupBy("customer_id")
        .agg(F.sum("unit_price").alias("price"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Number of distinct non-null purchase days per customer.  Columns: customer_id, daysvisited."""
    visits = sum(F.coalesce(F.bit_count(f"days_{i}"), F.lit(0)) for i in range(4))
    return visits_by_period(purchases).groupBy("customer_id").agg(F.sum(visits).alias("daysvisited"))


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Each customer's first purchase: lowest (order_date, product_id), NULLs first.

    Each customer's first day is found first, and then only that day's purchases are
    joined back and reduced to their lowest product id (a NULL id sorts first).  So
    tasks keep one row per customer, not one per customer and day, and no window and
    no sort over a customer's purchases is needed.
    """
    first_days = (
        purchases.groupBy("customer_id")
        .agg(F.min("order_date").alias("lowest_day"), F.max(F.col("order_date").isNull()).alias("has_null_day"))
        .select("customer_id", F.when(~F.col("has_null_day"), F.col("lowest_day")).alias("order_date"))
    )
    first = first_days.select(F.col("customer_id").alias("first_customer"), F.col("order_date").alias("first_day"))
    return (
        possible_matches(purchases, first_days, "customer_id", "order_date")
        .join(first, F.col("customer_id").eqNullSafe(F.col("first_customer"))
              & F.col("order_date").eqNullSafe(F.col("first_day")))
        .groupBy("customer_id")
        .agg(F.min("product_id").alias("lowest_product"), F.max(F.col("product_id").isNull()).alias("has_null_product"))
        .select("customer_id", F.when(~F.col("has_null_product"), F.col("lowest_product")).alias("product_id"))
    )


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's first item, same-day ties broken by the lowest product id.

    The purchase's own product id is kept; every menu row with that id adds a
    row with its name, and an id on no menu gives one row with a NULL name.
    Columns: customer_id, product_id, product_name, item_order (always 1).
    """
    names = menu.where(F.col("product_id").isNotNull()).select("product_id", "product_name")
    return (
        first_purchases(purchases)
        .join(names, "product_id", "left")
        .select("customer_id", "product_id", "product_name", F.lit(1).cast("int").alias("item_order"))
    )


def _menu_side_counts(counts: DataFrame, menu: DataFrame, keys: list[str]) -> DataFrame:
    """Attach menu rows to per-id purchase counts and regroup by the menu side.

    ``counts`` has ``keys`` + ``product_id`` + ``n``.  Unmatched ids fall into one
    group per ``keys`` with NULL id and name and a count of 0, as counting the
    menu-side id of a left join does.
    """
    m = menu.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("menu_product_id"), F.col("product_name").alias("menu_product_name"))
    joined = counts.join(m, counts["product_id"] == m["menu_product_id"], "left")
    return (
        joined.groupBy(*keys, "menu_product_id", "menu_product_name")
        .agg(F.sum(F.when(F.col("menu_product_id").isNotNull(), F.col("n")).otherwise(F.lit(0)))
             .alias("product_purchased"))
        .withColumnRenamed("menu_product_id", "product_id")
        .withColumnRenamed("menu_product_name", "product_name")
    )


def product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase count per menu-side (product_id, product_name); unmatched purchases count 0."""
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return _menu_side_counts(counts, menu, [])


def top_products(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased menu products with their purchase counts.

    Ties go to the lower product id, then the lower name (code point order),
    NULL last.  A top-k over a global order is planned as a bounded
    ``TakeOrderedAndProject``; nothing is fully sorted.
    Columns: product_id, product_name, product_purchased.
    """
    return (
        product_counts(purchases, menu)
        .orderBy(F.desc("product_purchased"), F.asc_nulls_last("product_id"), F.asc_nulls_last("product_name"))
        .limit(k)
        .select("product_id", "product_name", "product_purchased")
    )


def favorite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased menu products, every tie kept.

    Counts are taken per (customer, product id) and multiplied by the menu rows
    of each name, so the rank window holds one row per product a customer
    bought, not one per purchase.  A customer whose purchases all miss the menu
    gets one row with NULL product and count 0.
    Columns: customer_id, product_id, product_name, product_purchased, rank_order.
    """
    counts = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    names = (
        menu.where(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("menu_product_id"), "product_name")
        .agg(F.count(F.lit(1)).alias("menu_rows"))
    )
    per_product = (
        counts.join(names, F.col("product_id") == F.col("menu_product_id"), "left")
        .select("customer_id", F.col("menu_product_id").alias("product_id"), "product_name",
                F.coalesce(F.col("n") * F.col("menu_rows"), F.lit(0)).alias("product_purchased"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("product_purchased"))
    return (
        per_product.withColumn("rank_order", F.rank().over(w))
        .where(F.col("rank_order") == 1)
        .select("customer_id", "product_id", "product_name", "product_purchased", "rank_order")
        .distinct()  # the products that miss the menu are one row
    )


def customer_product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases, spend and first/last day for every (customer, product id) bought.

    Columns: customer_id, product_id, purchases, spend, first_date, last_date.
    """
    return (
        priced(purchases, menu)
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("spend"),
             F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    )


def daily_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per order day: purchases, distinct customers and revenue priced from the menu.

    Columns: order_date, purchases, customers, revenue.
    """
    return (
        priced(purchases, menu)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_id").alias("customers"),
             F.sum("unit_price").alias("revenue"))
    )


def monthly_product_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue and distinct buyers per calendar month and purchased product id.

    Columns: month, product_id, units, revenue, buyers.
    """
    return (
        priced(purchases.where(F.col("order_date").isNotNull()), menu)
        .groupBy(month_start(F.col("order_date")).alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("unit_price").alias("revenue"),
             F.count_distinct("customer_id").alias("buyers"))
    )


def best_seller_per_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased menu products of each calendar month, ties kept.

    Columns: month, product_id, product_name, product_purchased.
    """
    counts = (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = menu.where(F.col("product_id").isNotNull()).select("product_id", "product_name")
    per_product = (
        counts.join(names, "product_id")
        .groupBy("month", "product_id", "product_name")
        .agg(F.sum("n").alias("product_purchased"))
    )
    w = Window.partitionBy("month")
    return (
        per_product.withColumn("best", F.max("product_purchased").over(w))
        .where(F.col("product_purchased") == F.col("best"))
        .select("month", "product_id", "product_name", "product_purchased")
    )


def first_purchase_product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """How many customers made their first purchase with each product id.

    ``product_name`` is the smallest non-null menu name of the id (code point
    order).  Columns: product_id, product_name, customers.
    """
    names = (
        menu.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    )
    return (
        first_purchases(purchases)
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
        .join(names, "product_id", "left")
        .select("product_id", "product_name", "customers")
    )


def visit_frequency_distribution(purchases: DataFrame) -> DataFrame:
    """How many customers visited on each number of distinct days.  Columns: daysvisited, customers."""
    return visit_days(purchases).groupBy("daysvisited").agg(F.count(F.lit(1)).alias("customers"))


def top_spenders(purchases: DataFrame, menu: DataFrame, n: int = 100) -> DataFrame:
    """Customers with the highest total spend; ties at the boundary kept.

    ``spend_rank`` is 1 plus the number of customers with strictly greater
    spend.  Instead of ranking all customers in one global window, distinct
    spend levels are counted, the ``n`` highest levels are taken with a bounded
    top-k, and ranks are computed over those at most ``n`` levels.  Only
    customers on a level with rank <= n are then selected by an equi-join.
    Columns: customer_id, spend, spend_rank.
    """
    spend = (
        customer_spend(purchases, menu)
        .where(F.col("customer_id").isNotNull() & F.col("price").isNotNull())
        .select("customer_id", F.col("price").alias("spend"))
    )
    levels = spend.groupBy("spend").agg(F.count(F.lit(1)).alias("holders"))
    top_levels = levels.orderBy(F.desc("spend")).limit(n)
    above = Window.orderBy(F.desc("spend")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        top_levels.select("spend", (F.coalesce(F.sum("holders").over(above), F.lit(0)) + 1)
                          .cast("int").alias("spend_rank"))
        .where(F.col("spend_rank") <= n)
    )
    return spend.join(ranked, "spend").select("customer_id", "spend", "spend_rank")


def customer_summary(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                     rate: int = 10, multiplier: int = 2, bonus_names: tuple[str, ...] = ("sushi",)) -> DataFrame:
    """One profile row per customer id: purchases, spend, visits, dates, membership and points.

    Members are reduced to one row per customer before the join, so repeated
    members rows never multiply a count or sum.
    Columns: customer_id, purchases, spend, visit_days, first_order, last_order,
    is_member, join_date, points.
    """
    lookup = unit_prices(menu).join(unit_points(menu, rate, multiplier, bonus_names), "product_id", "left")
    profile = (
        purchases.join(lookup, "product_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("spend"),
             F.count_distinct("order_date").alias("visit_days"), F.min("order_date").alias("first_order"),
             F.max("order_date").alias("last_order"), F.sum("unit_points").alias("points"))
    )
    membership = (
        members.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
        .withColumn("is_member", F.lit(True))
    )
    return (
        profile.join(membership, "customer_id", "left")
        .select("customer_id", "purchases", "spend", "visit_days", "first_order", "last_order",
                F.coalesce(F.col("is_member"), F.lit(False)).alias("is_member"), "join_date", "points")
    )


def visit_gap_distribution(purchases: DataFrame, walk_in_ids: tuple[str, ...] = ("WALKIN",)) -> DataFrame:
    """How often card holders came back after each number of days since their previous visit day.

    Visits are distinct (customer, day) pairs; the walk-in id is left out
    because it stands for many people.  The previous-visit lookup is a window
    over one row per customer and day, so it is bounded by the calendar.
    Columns: gap_days, returns, customers.
    """
    keep = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    if walk_in_ids:
        keep = keep & ~F.col("customer_id").isin(*walk_in_ids)
    days = purchases.where(keep).select("customer_id", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (
        days.withColumn("gap_days", F.datediff(F.col("order_date"), previous))
        .where(F.col("gap_days").isNotNull())
        .groupBy("gap_days")
        .agg(F.count(F.lit(1)).alias("returns"), F.count_distinct("customer_id").alias("customers"))
    )

"""Shared relational building blocks of the analyses.

Most analyses relate purchases to members by customer id.  A single customer
id (for example the walk-in id, or one very active card) can hold a large
share of all purchases, so the patterns here first reduce purchases to the
customer-day grain with partial (map-side) aggregation.  A customer has at most
one row per calendar day at that grain, which bounds every later join or window
keyed by customer id no matter how hot the id is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.functions.pricing import unit_prices


def enrollments(members: DataFrame) -> DataFrame:
    """Distinct (customer_id, join_date) pairs with both values present."""
    return (
        members.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
        .select("customer_id", "join_date")
        .distinct()
    )


def dated_members(members: DataFrame) -> DataFrame:
    """Every members row with a join date, repeats kept (they multiply pairs)."""
    return members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")


def priced(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with ``unit_price`` and ``menu_rows`` of their product id (NULL when unmatched)."""
    return purchases.join(unit_prices(menu), "product_id", "left")


def purchase_lines(purchases: DataFrame, menu: DataFrame | None = None) -> DataFrame:
    """Purchases reduced to (customer_id, order_date, product_id) with a ``units`` count.

    NULLs group with NULLs.  With a menu, ``unit_price`` and ``menu_rows`` of the
    product are attached after the reduction, so the lookup touches one row per
    line instead of one per purchase.
    """
    lines = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("units"))
    if menu is None:
        return lines
    return lines.join(unit_prices(menu), "product_id", "left")


def customer_days(purchases: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date) pairs with both present and the purchases that day."""
    return (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def visits_by_period(purchases: DataFrame) -> DataFrame:
    """Per customer and ``period`` of 256 days since 1970: which days had a purchase.

    ``days_0`` to ``days_3`` hold one bit for each day of a quarter of the period, and are
    NULL for a quarter without purchases.  Telling a customer's days this way takes far
    fewer rows than one for each day, so every task that reads purchases keeps less in
    memory and shuffles less.  Purchases without a day have a period of their own.
    """
    quarters = [F.expr(f"bit_or(if((unix_date(order_date) >> 6 & 3) = {i}, 1L << (unix_date(order_date) & 63), null))")
                .alias(f"days_{i}") for i in range(4)]
    return purchases.groupBy("customer_id", F.shiftright(F.unix_date("order_date"), 8).alias("period")).agg(*quarters)


def _nearest_days(purchases: DataFrame, bounds: DataFrame, after: bool) -> DataFrame:
    """Each customer's earliest purchase day after ``bound`` (latest before it).  Columns: customer_id, order_date."""
    quarters = F.array(*[F.struct((F.col("period") * 256 + 64 * i).alias("start"), F.col(f"days_{i}").alias("days"))
                         for i in range(4)])
    # Days of the quarter that lie beyond the bound, whose place in it is below 0 or above 63 if it is in another one.
    place = "unix_date(bound) - start"
    if after:
        beyond = f"case when {place} < 0 then days when {place} < 63 then days & (-2L << ({place})) else 0L end"
        nearest = "min(start + length(bin(beyond)) - length(trim(trailing '0' from bin(beyond))))"
    else:
        beyond = f"case when {place} > 63 then days when {place} > 0 then days & ~(-1L << ({place})) else 0L end"
        nearest = "max(start + length(bin(beyond)) - 1)"
    return (
        visits_by_period(purchases.where("customer_id is not null and order_date is not null"))
        .join(bounds, "customer_id")
        .select("customer_id", "bound", F.inline(quarters))
        .select("customer_id", "start", F.expr(beyond).alias("beyond"))
        .where("beyond <> 0")
        .groupBy("customer_id")
        .agg(F.expr(f"date_from_unix_date({nearest})").alias("order_date"))
    )


def possible_matches(purchases: DataFrame, sought: DataFrame, *keys: str) -> DataFrame:
    """Purchases without most of those whose ``keys`` are not in ``sought``; none whose keys are in it is left out.

    Each row sought sets one of 2**26 bits, so what every task keeps of ``sought`` has
    a fixed limit, and few purchases are left to be shuffled for the exact join.
    """
    bit = F.xxhash64(*keys).bitwiseAND(F.lit((1 << 26) - 1))
    word, mask = F.shiftright(bit, 6), F.expr("1L << cast(bit & 63 as int)")
    marks = sought.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(mask).alias("marks"))
    return (
        purchases.withColumns({"word": word, "bit": bit})
        .join(F.broadcast(marks), "word")
        .where(F.col("marks").bitwiseAND(mask) != 0)
        .select(*purchases.columns)
    )


def purchases_around_joining(purchases: DataFrame, members: DataFrame, after: bool) -> DataFrame:
    """Purchases from the customer's earliest join day on (or before its latest), each of them once.

    Counting only these keeps the purchases of walk-ins and other non-members out of
    the aggregations and shuffles that follow.
    """
    bound_fn = F.min if after else F.max
    bounds = dated_members(members).groupBy("customer_id").agg(bound_fn("join_date").alias("bound"))
    in_time = F.col("order_date") >= F.col("bound") if after else F.col("order_date") < F.col("bound")
    return (
        possible_matches(purchases, bounds, "customer_id")
        .join(bounds, "customer_id")
        .where(in_time)
        .select(*purchases.columns)
    )


def nearest_purchase_day(purchases: DataFrame, members: DataFrame, after: bool) -> DataFrame:
    """Purchases on each member's nearest purchase day strictly after (or before) joining.

    Every purchase is paired with every members row of its customer whose
    join date is strictly before (after) the order date.  Per customer, the
    pairs on the earliest (latest) such day are returned, ties and exact
    repeats included.  This is a strict as-of match that keeps ties.

    The day is found from the customers' visit days, a few rows per customer,
    then only that day's purchases are joined back, so neither the search nor
    the ranking has to hold all purchases of a customer in one task.
    """
    dated = dated_members(members)
    # A purchase pairs with some members row exactly when it lies beyond the
    # earliest (latest) join date of its customer.
    bound_fn = F.min if after else F.max
    bounds = dated.groupBy("customer_id").agg(bound_fn("join_date").alias("bound"))
    target = _nearest_days(purchases, bounds, after)
    pair_ok = (F.col("order_date") > F.col("join_date")) if after else (F.col("order_date") < F.col("join_date"))
    return (
        possible_matches(purchases, target, "customer_id", "order_date")
        .join(target, ["customer_id", "order_date"])
        .join(dated, "customer_id")
        .where(pair_ok)
        .select("customer_id", "order_date", "join_date", "product_id",
                F.lit(1).cast("int").alias("rank_order"))
    )


def member_flag(order_date: Column, join_date: Column) -> Column:
    """'Y' when both dates are present and the order is on or after the join day, else 'N'."""
    return F.when(order_date >= join_date, F.lit("Y")).otherwise(F.lit("N"))

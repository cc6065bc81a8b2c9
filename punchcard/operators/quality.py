"""Data-quality reports over the history tables.

The tables have no keys, so repeated ids, identical rows, orphans and ids
that differ only in case or padding are all legal and all change results.
These reports make them visible without altering any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.sources.tables import SCHEMAS


def _profile_column(df: DataFrame, table: str, column: str) -> DataFrame:
    """Profile row of one column.

    The column is first reduced to its distinct values with their row counts
    (a hash aggregation combined map-side), so the shuffle carries distinct
    values only and the final single-row aggregate runs over that small set.
    """
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    c = F.col(column)
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_total"),
        F.coalesce(F.sum(F.when(c.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count(c).alias("distinct_values"),
        F.min(c).cast("string").alias("min_value"),
        F.max(c).cast("string").alias("max_value"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows_total", "nulls",
             "distinct_values", "min_value", "max_value")


def _profile_one(df: DataFrame, table: str) -> DataFrame:
    """Profile rows of every declared column of a table."""
    parts = [_profile_column(df, table, c) for c in SCHEMAS[table].fieldNames()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def history_table_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Row count, nulls, distinct values and range of every column of the three tables.

    Dates print as yyyy-MM-dd, integers in decimal and strings as stored; the
    range of strings follows Unicode code point order.
    Columns: table_name, column_name, rows_total, nulls, distinct_values, min_value, max_value.
    """
    return (
        _profile_one(purchases, "purchases")
        .unionByName(_profile_one(menu, "menu"))
        .unionByName(_profile_one(members, "members"))
    )


def orphan_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchased product ids on no menu row, with volume, buyers and first and last day.

    Columns: product_id, purchases, customers, first_date, last_date.
    """
    listed = menu.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return (
        purchases.where(F.col("product_id").isNotNull())
        .join(listed, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_id").alias("customers"),
             F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    )


def duplicate_menu_ids(menu: DataFrame) -> DataFrame:
    """Menu product ids listed on two or more rows, with their prices and names.

    Columns: product_id, menu_rows, distinct_prices, min_price, max_price, names.
    """
    return (
        menu.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("menu_rows"), F.count_distinct("price").alias("distinct_prices"),
             F.min("price").alias("min_price"), F.max("price").alias("max_price"),
             F.array_sort(F.collect_set("product_name")).alias("names"))
        .where(F.col("menu_rows") >= 2)
    )


def duplicate_member_ids(members: DataFrame) -> DataFrame:
    """Customer ids with two or more members rows and how their join dates differ.

    ``exact_repeats`` is the row count minus the number of distinct join dates,
    a NULL date counting as one value.
    Columns: customer_id, member_rows, distinct_dates, first_join, last_join, exact_repeats.
    """
    return (
        members.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("member_rows"), F.count_distinct("join_date").alias("distinct_dates"),
             F.min("join_date").alias("first_join"), F.max("join_date").alias("last_join"),
             F.max(F.col("join_date").isNull().cast("long")).alias("has_null"))
        .where(F.col("member_rows") >= 2)
        .select("customer_id", "member_rows", "distinct_dates", "first_join", "last_join",
                (F.col("member_rows") - F.col("distinct_dates") - F.col("has_null")).alias("exact_repeats"))
    )


def identical_purchase_groups(purchases: DataFrame) -> DataFrame:
    """Groups of two or more identical purchase rows.  Columns: customer_id, order_date, product_id, copies."""
    return (
        purchases.groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# Unicode white space (Java regex property) trimmed from both ends of an id.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def normalized_id(customer_id) -> F.Column:
    """An id with surrounding white space removed and letters upper-cased one by one.

    A letter whose capital form is several letters stays as it is, so ids that
    are spelled differently do not become equal.
    """
    letters = F.split(F.regexp_replace(customer_id, _EDGE_SPACE, ""), "")
    return F.array_join(F.transform(letters, lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c)), "")


def near_duplicate_customer_ids(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Stored ids that differ from another stored id only by letter case or surrounding space.

    Columns: customer_id, normalized, in_purchases, in_members.
    """
    ids = (
        purchases.where(F.col("customer_id").isNotNull()).select(
            "customer_id", F.lit(True).alias("p"), F.lit(False).alias("m"))
        .unionByName(members.where(F.col("customer_id").isNotNull()).select(
            "customer_id", F.lit(False).alias("p"), F.lit(True).alias("m")))
        .groupBy("customer_id")
        .agg(F.max("p").alias("in_purchases"), F.max("m").alias("in_members"))
        .withColumn("normalized", normalized_id(F.col("customer_id")))
    )
    crowded = ids.groupBy("normalized").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return ids.join(crowded, "normalized").select("customer_id", "normalized", "in_purchases", "in_members")

"""Menu pricing reduced to one row per product id.

A purchase joined to the menu matches every menu row with its product id, so
a repeated id prices the purchase once per row.  Summing those prices per id
first gives the same totals while the join becomes a lookup on a unique key:
no purchase row is multiplied, and the small lookup side can be broadcast by
the planner when its measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_price(price: Column | str = "price") -> Column:
    """Price widened to bigint so that sums and point products cannot overflow."""
    col = F.col(price) if isinstance(price, str) else price
    return col.cast("long")


def unit_prices(menu: DataFrame) -> DataFrame:
    """Per menu product id: summed price of its rows and the number of rows.

    ``unit_price`` is NULL when every matching row has a NULL price, so a
    purchase priced only by NULLs contributes nothing to a sum, as in a join.
    ``menu_rows`` counts the rows a purchase would be joined to.
    """
    return (
        menu.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(long_price()).alias("unit_price"), F.count(F.lit(1)).alias("menu_rows"))
    )


def unit_points(menu: DataFrame, rate: int, multiplier: int, bonus_names: Sequence[str]) -> DataFrame:
    """Per menu product id: loyalty points one purchase of it earns.

    Each matching menu row earns ``price * rate``, times ``multiplier`` when its
    name equals one of ``bonus_names`` exactly (case, spaces and accents count).
    """
    return (
        menu.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(row_points(F.col("price"), F.col("product_name"), rate, multiplier, bonus_names))
             .alias("unit_points"))
    )


def is_bonus_name(name: Column, bonus_names: Sequence[str]) -> Column:
    """True when a product name equals one of the bonus names exactly."""
    if not bonus_names:
        return F.lit(False)
    return name.isin(*bonus_names)


def row_points(price: Column, name: Column, rate: int, multiplier: int, bonus_names: Sequence[str]) -> Column:
    """Points of one purchase-menu row under the named-bonus rule."""
    factor = F.when(is_bonus_name(name, bonus_names), F.lit(multiplier)).otherwise(F.lit(1)).cast("long")
    return long_price(price) * F.lit(rate).cast("long") * factor

"""The promotion rule: a welcome week after joining and bonus product ids.

A purchase by a member earns ``price * rate``; it earns ``multiplier`` times
that when its day falls in the welcome week (join day through join day +
``promo_days`` - 1) or its product id is a bonus id.  The two bonuses never
stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_welcome_week(order_date: Column, join_date: Column, promo_days: int) -> Column:
    """True when the order day lies in the welcome week that starts on the join day."""
    return (order_date >= join_date) & (order_date <= F.date_add(join_date, promo_days - 1))


def is_bonus_product(product_id: Column, bonus_ids: Sequence[int]) -> Column:
    """True when the product id is one of the bonus ids."""
    if not bonus_ids:
        return F.lit(False)
    return product_id.isin(*[int(i) for i in bonus_ids])


def promotion_factor(doubled: Column, multiplier: int) -> Column:
    """``multiplier`` when the row earns the bonus, else 1, as bigint."""
    return F.when(doubled, F.lit(multiplier)).otherwise(F.lit(1)).cast("long")

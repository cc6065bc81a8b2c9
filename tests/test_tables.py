"""Typed tables: text rows survive coercion, append and read-back; results ignore partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from punchcard.operators import membership, points, purchases
from punchcard.sources.tables import (
    History,
    append_rows,
    create_typed_table,
    inline_rows,
    scan_table,
)


def test_text_rows_survive_cast_append_and_read_back(spark, scratch_dir):
    table = create_typed_table(spark, "loyalty_tables_test", "purchases", location=f"{scratch_dir}/purchases")
    assert scan_table(spark, table, "purchases").count() == 0
    # Text rows made up for the test.
    rows = [("A", "2021-01-01", "1"), ("A", "2021-01-01", "1"), ("B", None, "2"), (None, "2021-02-28", None)]
    append_rows(inline_rows(spark, rows, "purchases"), table, "purchases")
    append_rows(inline_rows(spark, rows[:1], "purchases"), table, "purchases")
    back = Counter(tuple(r) for r in scan_table(spark, table, "purchases").collect())
    assert back == Counter({("A", dt.date(2021, 1, 1), 1): 3, ("B", None, 2): 1, (None, dt.date(2021, 2, 28), None): 1})
    assert scan_table(spark, table, "purchases").schema.simpleString() == \
        "struct<customer_id:string,order_date:date,product_id:bigint>"


def test_malformed_text_raises(spark):
    with pytest.raises(Exception):
        inline_rows(spark, [("A", "2021-13-45", "1")], "purchases").collect()


ANALYSES = [
    lambda h: purchases.customer_spend(h.purchases, h.menu),
    lambda h: purchases.favorite_products(h.purchases, h.menu),
    lambda h: membership.rank_member_sales(h.purchases, h.members, h.menu),
    lambda h: membership.first_purchase_after_joining(h.purchases, h.members),
    lambda h: points.promotion_points(h.purchases, h.members, h.menu),
]


@pytest.mark.parametrize("index", range(len(ANALYSES)))
def test_repartitioning_inputs_changes_no_result(spark, sf0001, index):
    h = History.read(spark, sf0001)
    shuffled = History(h.purchases.repartition(7, "product_id"), h.menu.repartition(3), h.members.repartition(5))
    build = ANALYSES[index]
    assert Counter(tuple(r) for r in build(h).collect()) == Counter(tuple(r) for r in build(shuffled).collect())

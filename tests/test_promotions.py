"""Promotion scenarios and missed points on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punchcard.operators.points import promotion_points
from punchcard.operators.promotions import missed_points, promotion_what_if
from punchcard.sources.tables import History, inline_rows


def test_scenarios_cost_what_their_rules_earn(spark, sf0001):
    h = History.read(spark, sf0001)
    scenarios = [("short", "2022-06-30", 3, [2, 3]), ("none", "1999-01-01", 7, [1])]
    got = {r["scenario"]: r for r in promotion_what_if(h.purchases, h.members, h.menu, scenarios).collect()}
    points = promotion_points(h.purchases, h.members, h.menu, dt.date(2022, 6, 30), 3, bonus_ids=[2, 3])
    assert tuple(got["short"][1:3]) == tuple(points.agg(F.count("*"), F.sum("points")).first())
    assert tuple(got["none"]) == ("none", 0, None, None)
    with pytest.raises(ValueError):
        promotion_what_if(h.purchases, h.members, h.menu, [])


def test_missed_points_go_to_the_plain_id_once(spark):
    menu = inline_rows(spark, [(1, "soup", 5), (2, "rice", 3)], "menu")
    members = inline_rows(spark, [("A", "2021-01-10"), (" a", "2021-01-05"), ("é", "2021-01-01"), ("B", None)], "members")
    bought = [("A", "2021-01-10", 1), ("a ", "2021-01-06", 2), ("a ", "2021-01-06", 2), ("\ta", "2021-03-01", 1),
              ("a", "2021-03-01", 2), ("a", "2021-03-01", 9), ("a", None, 1), ("É", "2021-01-01", 1), ("b", "2021-01-01", 1), (None, "2021-01-01", 1)]
    got = missed_points(inline_rows(spark, bought, "purchases"), members, menu)
    assert [tuple(r) for r in got.collect()] == [("A", dt.date(2021, 1, 5), 5, 60 + 60 + 100 + 30)]


def test_missed_points_of_members_enrolled_under_an_odd_id(spark):
    menu = inline_rows(spark, [(2, "rice", 3)], "menu")
    members = inline_rows(spark, [("b\t", "2021-01-01"), ("C", "2021-01-01")], "members")
    bought = inline_rows(spark, [("B", "2021-03-01", 2), ("C", "2021-03-01", 2), ("D", "2021-03-01", 2)], "purchases")
    assert [tuple(r) for r in missed_points(bought, members, menu).collect()] == [("B", dt.date(2021, 1, 1), 1, 30)]

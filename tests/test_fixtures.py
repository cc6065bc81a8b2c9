"""The twelve core analyses on a small seed and on an edge-case fixture, with hand-worked results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from punchcard.operators import membership, points, purchases
from punchcard.sources.tables import inline_rows

D = dt.date

# Rows made up for the test, with results worked out by hand.
SEED_MENU = [(1, "sushi", 9), (2, "gyoza", 7), (3, "udon", 11)]
SEED_MEMBERS = [("K", "2021-01-12"), ("L", "2021-01-06")]
SEED_SALES = [
    ("K", "2021-01-03", 2), ("K", "2021-01-03", 3), ("K", "2021-01-12", 1), ("K", "2021-01-14", 3),
    ("K", "2021-01-14", 3), ("K", "2021-01-19", 2), ("L", "2021-01-02", 1), ("L", "2021-01-05", 2),
    ("L", "2021-01-08", 1), ("L", "2021-01-20", 3), ("L", "2021-02-03", 2), ("M", "2021-01-04", 2),
    ("M", "2021-01-09", 2), ("M", "2021-01-09", 3),
]

# Edge cases made up for the test.  Product 99 is on no menu; H never buys; G has a NULL join date and a NULL order date.
EDGE_MENU = SEED_MENU
EDGE_MEMBERS = [("D", "2021-01-10"), ("E", "2021-01-28"), ("G", None), ("H", "2021-01-05")]
EDGE_SALES = [
    ("D", "2021-01-09", 2), ("D", "2021-01-09", 2), ("D", "2021-01-10", 2), ("D", "2021-01-10", 3),
    ("D", "2021-01-16", 3), ("D", "2021-01-17", 3), ("E", "2021-01-20", 99), ("E", "2021-01-31", 2),
    ("E", "2021-02-01", 1), ("F", "2021-01-05", 99), ("G", None, 3), ("G", "2021-01-03", 1),
]


@pytest.fixture(scope="module")
def seed(spark):
    return (inline_rows(spark, SEED_SALES, "purchases"), inline_rows(spark, SEED_MENU, "menu"),
            inline_rows(spark, SEED_MEMBERS, "members"))


@pytest.fixture(scope="module")
def edge(spark):
    return (inline_rows(spark, EDGE_SALES, "purchases"), inline_rows(spark, EDGE_MENU, "menu"),
            inline_rows(spark, EDGE_MEMBERS, "members"))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_seed_customer_spend(seed):
    s, m, _ = seed
    assert bag(purchases.customer_spend(s, m)) == Counter([("K", 56), ("L", 43), ("M", 25)])


def test_seed_visit_days(seed):
    s, _, _ = seed
    assert bag(purchases.visit_days(s)) == Counter([("K", 4), ("L", 5), ("M", 2)])


def test_seed_first_purchase(seed):
    s, m, _ = seed
    assert bag(purchases.first_purchase(s, m)) == Counter(
        [("K", 2, "gyoza", 1), ("L", 1, "sushi", 1), ("M", 2, "gyoza", 1)])


def test_seed_top_products(seed):
    s, m, _ = seed
    assert bag(purchases.top_products(s, m)) == Counter([(2, "gyoza", 6)])


def test_seed_favorite_products(seed):
    s, m, _ = seed
    assert bag(purchases.favorite_products(s, m)) == Counter([
        ("K", 3, "udon", 3, 1), ("L", 1, "sushi", 2, 1), ("L", 2, "gyoza", 2, 1), ("M", 2, "gyoza", 2, 1)])


def test_seed_first_purchase_after_joining(seed):
    s, _, b = seed
    assert bag(membership.first_purchase_after_joining(s, b)) == Counter([
        ("K", D(2021, 1, 14), D(2021, 1, 12), 3, 1), ("K", D(2021, 1, 14), D(2021, 1, 12), 3, 1),
        ("L", D(2021, 1, 8), D(2021, 1, 6), 1, 1)])


def test_seed_last_purchase_before_joining(seed):
    s, _, b = seed
    assert bag(membership.last_purchase_before_joining(s, b)) == Counter([
        ("K", D(2021, 1, 3), D(2021, 1, 12), 2, 1), ("K", D(2021, 1, 3), D(2021, 1, 12), 3, 1),
        ("L", D(2021, 1, 5), D(2021, 1, 6), 2, 1)])


def test_seed_pre_membership_totals(seed):
    s, m, b = seed
    assert bag(membership.pre_membership_totals(s, b, m)) == Counter([("K", 2, 18), ("L", 2, 16)])


def test_seed_loyalty_points(seed):
    s, m, _ = seed
    assert bag(points.loyalty_points(s, m)) == Counter([("K", 650), ("L", 610), ("M", 250)])


def test_seed_promotion_points(seed):
    s, m, b = seed
    assert bag(points.promotion_points(s, b, m)) == Counter([("K", 870), ("L", 540)])


SEED_FLAGS = ["N", "N", "Y", "Y", "Y", "Y", "N", "N", "Y", "Y", "Y", "N", "N", "N"]
SEED_RANKS = [None, None, 1, 2, 2, 4, None, None, 1, 2, 3, None, None, None]


def test_seed_flag_and_rank(seed):
    s, m, b = seed
    flagged = bag(membership.flag_member_sales(s, b, m).select("customer_id", "order_date", "product_id",
                                                               "member_flag"))
    expected = Counter((c, D.fromisoformat(d), p, f) for (c, d, p), f in zip(SEED_SALES, SEED_FLAGS))
    assert flagged == expected
    ranked = bag(membership.rank_member_sales(s, b, m).select("customer_id", "order_date", "member_flag",
                                                              "ranking"))
    expected = Counter((c, D.fromisoformat(d), f, r) for (c, d, _), f, r in zip(SEED_SALES, SEED_FLAGS, SEED_RANKS))
    assert ranked == expected


def test_edge_customer_spend(edge):
    s, m, _ = edge
    assert bag(purchases.customer_spend(s, m)) == Counter([("D", 54), ("E", 16), ("F", None), ("G", 20)])


def test_edge_visit_days(edge):
    s, _, _ = edge
    assert bag(purchases.visit_days(s)) == Counter([("D", 4), ("E", 3), ("F", 1), ("G", 1)])


def test_edge_first_purchase(edge):
    s, m, _ = edge
    assert bag(purchases.first_purchase(s, m)) == Counter(
        [("D", 2, "gyoza", 1), ("E", 99, None, 1), ("F", 99, None, 1), ("G", 3, "udon", 1)])


def test_edge_top_products_tie_goes_to_lower_id(edge):
    s, m, _ = edge
    assert bag(purchases.top_products(s, m)) == Counter([(2, "gyoza", 4)])


def test_edge_favorite_products(edge):
    s, m, _ = edge
    assert bag(purchases.favorite_products(s, m)) == Counter([
        ("D", 2, "gyoza", 3, 1), ("D", 3, "udon", 3, 1), ("E", 1, "sushi", 1, 1), ("E", 2, "gyoza", 1, 1),
        ("F", None, None, 0, 1), ("G", 1, "sushi", 1, 1), ("G", 3, "udon", 1, 1)])


def test_edge_first_purchase_after_joining(edge):
    s, _, b = edge
    assert bag(membership.first_purchase_after_joining(s, b)) == Counter([
        ("D", D(2021, 1, 16), D(2021, 1, 10), 3, 1), ("E", D(2021, 1, 31), D(2021, 1, 28), 2, 1)])


def test_edge_last_purchase_before_joining_keeps_duplicates(edge):
    s, _, b = edge
    assert bag(membership.last_purchase_before_joining(s, b)) == Counter([
        ("D", D(2021, 1, 9), D(2021, 1, 10), 2, 1), ("D", D(2021, 1, 9), D(2021, 1, 10), 2, 1),
        ("E", D(2021, 1, 20), D(2021, 1, 28), 99, 1)])


def test_edge_pre_membership_totals(edge):
    s, m, b = edge
    assert bag(membership.pre_membership_totals(s, b, m)) == Counter([("D", 1, 14), ("E", 1, None)])


def test_edge_loyalty_points(edge):
    s, m, _ = edge
    assert bag(points.loyalty_points(s, m)) == Counter([("D", 540), ("E", 250), ("F", None), ("G", 290)])


def test_edge_promotion_points(edge):
    s, m, b = edge
    assert bag(points.promotion_points(s, b, m)) == Counter([("D", 830), ("E", 140)])


EDGE_FLAGS = ["N", "N", "Y", "Y", "Y", "Y", "N", "Y", "Y", "N", "N", "N"]
EDGE_RANKS = [None, None, 1, 1, 3, 4, None, 1, 2, None, None, None]


def test_edge_flag_and_rank_leave_gaps(edge):
    s, m, b = edge
    ranked = bag(membership.rank_member_sales(s, b, m).select("customer_id", "order_date", "member_flag",
                                                              "ranking"))
    expected = Counter((c, None if d is None else D.fromisoformat(d), f, r)
                       for (c, d, _), f, r in zip(EDGE_SALES, EDGE_FLAGS, EDGE_RANKS))
    assert ranked == expected


def test_flag_keeps_row_count_with_unique_dimension_keys(edge):
    s, m, b = edge
    assert membership.flag_member_sales(s, b, m).count() == s.count()
    assert membership.rank_member_sales(s, b, m).count() == s.count()


def test_loyalty_with_multiplier_one_is_rate_times_spend(seed):
    s, m, _ = seed
    spend = dict((r[0], r[1]) for r in purchases.customer_spend(s, m).collect())
    pts = dict((r[0], r[1]) for r in points.loyalty_points(s, m, multiplier=1).collect())
    assert pts == {k: 10 * v for k, v in spend.items()}


def test_repeated_dimension_keys_multiply(spark):
    s = inline_rows(spark, [("A", "2021-01-02", 1)], "purchases")
    m = inline_rows(spark, [(1, "sushi", 10), (1, "sushi", 10), (1, "Sushi", 12)], "menu")
    b = inline_rows(spark, [("A", "2021-01-01"), ("A", "2021-01-01")], "members")
    assert bag(purchases.customer_spend(s, m)) == Counter([("A", 32)])
    assert bag(points.loyalty_points(s, m)) == Counter([("A", 200 + 200 + 120)])
    assert membership.flag_member_sales(s, b, m).count() == 6
    assert bag(points.promotion_points(s, b, m)) == Counter([("A", 2 * 2 * 32 * 10)])
    assert bag(purchases.top_products(s, m, k=2)) == Counter([(1, "sushi", 2), (1, "Sushi", 1)])


def test_empty_tables(spark):
    s = inline_rows(spark, [], "purchases")
    m = inline_rows(spark, [], "menu")
    b = inline_rows(spark, [], "members")
    for df in (purchases.customer_spend(s, m), purchases.favorite_products(s, m),
               membership.rank_member_sales(s, b, m), points.promotion_points(s, b, m),
               membership.first_purchase_after_joining(s, b)):
        assert df.count() == 0


def test_edge_welcome_week_sales(edge):
    s, m, b = edge
    assert bag(membership.welcome_week_sales(b, s, m)) == Counter([
        ("D", D(2021, 1, 10), 3, 29), ("E", D(2021, 1, 28), 2, 16), ("H", D(2021, 1, 5), 0, None)])


def test_edge_join_boundary_purchases(edge):
    s, _, b = edge
    assert bag(membership.join_boundary_purchases(b, s)) == Counter([
        ("D", D(2021, 1, 10), D(2021, 1, 9), 2, 2, D(2021, 1, 16), 1),
        ("E", D(2021, 1, 28), D(2021, 1, 20), 1, 0, D(2021, 1, 31), 1),
        ("H", D(2021, 1, 5), None, 0, 0, None, 0)])


def test_edge_members_without_purchases(edge):
    s, _, b = edge
    assert bag(membership.members_without_purchases(b, s)) == Counter([("H", 1, D(2021, 1, 5))])


def test_edge_pre_post_join_spend(edge):
    s, m, b = edge
    assert bag(membership.pre_post_join_spend(s, b, m)) == Counter([
        ("D", 2, 14, 4, 40), ("E", 1, None, 2, 16), ("G", 2, 20, 0, None)])


def test_edge_enrollments_and_cohorts(edge):
    s, m, b = edge
    assert bag(membership.enrollments_by_month(b, s)) == Counter([(D(2021, 1, 1), 3, 3, 2)])
    assert bag(membership.cohort_spend(b, s, m)) == Counter([
        (D(2021, 1, 1), 0, 2, 5, 47), (D(2021, 1, 1), 1, 1, 1, 9)])


def test_seed_points_ledger_and_monthly_statement(seed):
    s, m, b = seed
    ledger = points.points_ledger(s, b, m).select("customer_id", "order_date", "in_welcome_week",
                                                  "is_bonus_product", "points")
    assert bag(ledger.where("customer_id = 'L'")) == Counter([
        ("L", D(2021, 1, 2), False, True, 180), ("L", D(2021, 1, 5), False, False, 70),
        ("L", D(2021, 1, 8), True, True, 180), ("L", D(2021, 1, 20), False, False, 110)])
    assert bag(points.monthly_points_statement(s, b, m)) == Counter([
        ("K", D(2021, 1, 1), 870, 870), ("L", D(2021, 1, 1), 540, 540), ("L", D(2021, 2, 1), 70, 610)])

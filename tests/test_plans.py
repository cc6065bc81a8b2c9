"""Physical plans: no Python evaluation, no Cartesian products, pushdown and pruning reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from punchcard.operators.promotions import missed_points
from punchcard.plans import jobs
from punchcard.sources.tables import History

BATCH_JOBS = [
    "customer_spend", "visit_days", "first_purchase", "top_products", "favorite_products",
    "first_purchase_after_joining", "last_purchase_before_joining", "pre_membership_totals", "loyalty_points",
    "promotion_points", "flag_member_sales", "rank_member_sales", "customer_product_counts", "daily_revenue",
    "monthly_product_sales", "best_seller_per_month", "customer_summary", "first_purchase_product_counts",
    "visit_frequency_distribution", "top_spenders", "history_table_profile", "members_without_purchases",
    "pre_post_join_spend", "welcome_week_sales", "join_boundary_purchases", "enrollments_by_month",
    "cohort_spend", "member_flag_daily_counts", "new_vs_returning_daily", "points_ledger",
    "monthly_points_statement", "product_points", "orphan_purchases", "duplicate_menu_ids",
    "duplicate_member_ids", "identical_purchase_groups", "near_duplicate_customer_ids",
    "approx_daily_distinct_customers", "approx_product_reach", "approx_spend_percentiles", "approx_top_products",
    "visit_gap_distribution", "cohort_retention", "product_demand_forecast",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_evaluation_or_cartesian_product(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_cutoff_is_pushed_to_the_purchases_scan(spark, sf001):
    text = plan_text(jobs.promotion_points(spark, sf001))
    assert "LessThanOrEqual(order_date,2021-01-31)" in text


def test_spend_reads_only_the_needed_columns(spark, sf001):
    text = plan_text(jobs.customer_spend(spark, sf001))
    assert "ReadSchema: struct<customer_id:string,product_id:bigint>" in text
    assert "ReadSchema: struct<product_id:bigint,price:int>" in text


def test_membership_analyses_never_sort_a_customer_in_one_window(spark, sf001):
    for name in ("first_purchase_after_joining", "last_purchase_before_joining", "first_purchase"):
        assert "Window" not in plan_text(getattr(jobs, name)(spark, sf001)), name


@pytest.mark.parametrize("name", ["visit_days", "visit_frequency_distribution", "cohort_retention",
                                  "first_purchase_after_joining", "last_purchase_before_joining"])
def test_tasks_keep_no_row_for_every_day_of_a_customer(spark, sf001, name):
    assert not re.search(r"Keys.*customer_id.*order_date", plan_text(getattr(jobs, name)(spark, sf001)))


def test_first_purchases_keep_no_row_for_every_day_of_a_customer(spark, sf001):
    assert not re.search(r"Keys.*customer_id[^,]*, order_date", plan_text(jobs.first_purchase(spark, sf001)))


def test_favorite_products_are_not_grouped_again_by_menu_name(spark, sf001):
    assert not re.search(r"Keys.*customer_id.*menu_product_name", plan_text(jobs.favorite_products(spark, sf001)))


@pytest.mark.parametrize("name, in_time", [("pre_membership_totals", "<"), ("rank_member_sales", ">=")])
def test_only_purchases_on_the_right_side_of_joining_are_counted(spark, sf001, name, in_time):
    assert re.search(rf"order_date#\d+ {in_time} bound#", plan_text(getattr(jobs, name)(spark, sf001)))


def test_ranks_keep_no_row_for_every_dish_of_a_day(spark, sf001):
    assert not re.search(r"Keys.*order_date.*product_id", plan_text(jobs.rank_member_sales(spark, sf001)))


def test_missed_points_add_up_only_ids_written_differently(spark, sf001):
    h = History.read(spark, sf001)
    assert re.search(r"Condition.*odd.*upper", plan_text(missed_points(h.purchases, h.members, h.menu)))

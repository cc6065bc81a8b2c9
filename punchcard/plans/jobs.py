"""Jobs: read the history tables from a data folder and run one analysis.

Each job takes a session and the folder holding ``purchases.parquet``,
``menu.parquet`` and ``members.parquet`` and returns the analysis as a lazy
DataFrame.  Jobs that award points take the ``rules`` of the analysis they run, such as
``cutoff``, ``promo_days`` or ``bonus_ids``; all others use default parameters.  Nothing is collected; callers decide
whether to write, count or display the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchcard.operators import approximate, baskets, membership, modeling, points, promotions, purchases, quality, retention, uplift
from punchcard.sources.store import current_history as _history


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount each customer spent."""
    h = _history(spark, data_dir)
    return purchases.customer_spend(h.purchases, h.menu)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase days per customer."""
    return purchases.visit_days(_history(spark, data_dir).purchases)


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first purchased item."""
    h = _history(spark, data_dir)
    return purchases.first_purchase(h.purchases, h.menu)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most purchased menu product."""
    h = _history(spark, data_dir)
    return purchases.top_products(h.purchases, h.menu)


def favorite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most purchased menu products."""
    h = _history(spark, data_dir)
    return purchases.favorite_products(h.purchases, h.menu)


def first_purchase_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases on each member's first purchase day after joining."""
    h = _history(spark, data_dir)
    return membership.first_purchase_after_joining(h.purchases, h.members)


def last_purchase_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases on each member's last purchase day before joining."""
    h = _history(spark, data_dir)
    return membership.last_purchase_before_joining(h.purchases, h.members)


def pre_membership_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products and spend per member before joining."""
    h = _history(spark, data_dir)
    return membership.pre_membership_totals(h.purchases, h.members, h.menu)


def loyalty_points(spark: SparkSession, data_dir: str, **rules: object) -> DataFrame:
    """Points per customer with the named bonus product."""
    h = _history(spark, data_dir)
    return points.loyalty_points(h.purchases, h.menu, **rules)


def promotion_points(spark: SparkSession, data_dir: str, **rules: object) -> DataFrame:
    """Members' points at the cutoff with the welcome-week and bonus-id rules."""
    h = _history(spark, data_dir)
    return points.promotion_points(h.purchases, h.members, h.menu, **rules)


def promotion_what_if(spark: SparkSession, data_dir: str, **rules: object) -> DataFrame:
    """What other promotion rules would cost, one row per scenario in ``scenarios``."""
    h = _history(spark, data_dir)
    return promotions.promotion_what_if(h.purchases, h.members, h.menu, **rules)


def flag_member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale flagged by membership status on its day."""
    h = _history(spark, data_dir)
    return membership.flag_member_sales(h.purchases, h.members, h.menu)


def rank_member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the date rank of member sales."""
    h = _history(spark, data_dir)
    return membership.rank_member_sales(h.purchases, h.members, h.menu)


def customer_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, spend and date range per customer and product."""
    h = _history(spark, data_dir)
    return purchases.customer_product_counts(h.purchases, h.menu)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, customers and revenue per order day."""
    h = _history(spark, data_dir)
    return purchases.daily_revenue(h.purchases, h.menu)


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and buyers per month and product."""
    h = _history(spark, data_dir)
    return purchases.monthly_product_sales(h.purchases, h.menu)


def best_seller_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling menu products of each month."""
    h = _history(spark, data_dir)
    return purchases.best_seller_per_month(h.purchases, h.menu)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer."""
    h = _history(spark, data_dir)
    return purchases.customer_summary(h.purchases, h.menu, h.members)


def first_purchase_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per first-purchased product."""
    h = _history(spark, data_dir)
    return purchases.first_purchase_product_counts(h.purchases, h.menu)


def visit_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per number of visit days."""
    return purchases.visit_frequency_distribution(_history(spark, data_dir).purchases)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred highest-spending customers, boundary ties kept."""
    h = _history(spark, data_dir)
    return purchases.top_spenders(h.purchases, h.menu)


def history_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the three history tables."""
    h = _history(spark, data_dir)
    return quality.history_table_profile(h.purchases, h.menu, h.members)


def members_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who never bought anything."""
    h = _history(spark, data_dir)
    return membership.members_without_purchases(h.members, h.purchases)


def pre_post_join_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, sale rows and spend before and after joining."""
    h = _history(spark, data_dir)
    return membership.pre_post_join_spend(h.purchases, h.members, h.menu)


def welcome_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrollment, purchases and spend in the welcome week."""
    h = _history(spark, data_dir)
    return membership.welcome_week_sales(h.members, h.purchases, h.menu)


def join_boundary_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrollment, the purchase days around the join day."""
    h = _history(spark, data_dir)
    return membership.join_boundary_purchases(h.members, h.purchases)


def enrollments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per month and how many bought after joining."""
    h = _history(spark, data_dir)
    return membership.enrollments_by_month(h.members, h.purchases)


def cohort_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by join-month cohort and months since joining."""
    h = _history(spark, data_dir)
    return membership.cohort_spend(h.members, h.purchases, h.menu)


def member_flag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, sale rows, customers and spend by member flag."""
    h = _history(spark, data_dir)
    return membership.member_flag_daily_counts(h.purchases, h.members, h.menu)


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, first-time versus returning buyers."""
    return membership.new_vs_returning_daily(_history(spark, data_dir).purchases)


def points_ledger(spark: SparkSession, data_dir: str, **rules: object) -> DataFrame:
    """Every member purchase up to the cutoff with its promotion points."""
    h = _history(spark, data_dir)
    return points.points_ledger(h.purchases, h.members, h.menu, **rules)


def monthly_points_statement(spark: SparkSession, data_dir: str, **rules: object) -> DataFrame:
    """Promotion points per member and month with the running balance."""
    h = _history(spark, data_dir)
    return points.monthly_points_statement(h.purchases, h.members, h.menu, **rules)


def product_points(spark: SparkSession, data_dir: str, **rules: object) -> DataFrame:
    """Loyalty points earned per menu product."""
    h = _history(spark, data_dir)
    return points.product_points(h.purchases, h.menu, **rules)


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products missing from the menu."""
    h = _history(spark, data_dir)
    return quality.orphan_purchases(h.purchases, h.menu)


def duplicate_menu_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu ids listed more than once."""
    return quality.duplicate_menu_ids(_history(spark, data_dir).menu)


def duplicate_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with several members rows."""
    return quality.duplicate_member_ids(_history(spark, data_dir).members)


def identical_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical purchase rows."""
    return quality.identical_purchase_groups(_history(spark, data_dir).purchases)


def near_duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that differ from another only by case or surrounding space."""
    h = _history(spark, data_dir)
    return quality.near_duplicate_customer_ids(h.purchases, h.members)


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per day."""
    return approximate.approx_daily_distinct_customers(_history(spark, data_dir).purchases)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return approximate.approx_product_reach(_history(spark, data_dir).purchases)


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer spend."""
    h = _history(spark, data_dir)
    return approximate.approx_spend_percentiles(h.purchases, h.menu)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in at least one percent of purchases."""
    return approximate.approx_top_products(_history(spark, data_dir).purchases)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behaviour segment per card holder."""
    h = _history(spark, data_dir)
    return modeling.customer_segments(h.purchases, h.menu, h.members)


def membership_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of joining for each non-member card holder."""
    h = _history(spark, data_dir)
    return modeling.membership_propensity(h.purchases, h.menu, h.members)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units forecast per menu product after the history ends."""
    h = _history(spark, data_dir)
    return modeling.product_demand_forecast(h.purchases, h.menu)


def visit_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per number of days since the previous visit."""
    return purchases.visit_gap_distribution(_history(spark, data_dir).purchases)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each join-month cohort buying in each month since joining."""
    h = _history(spark, data_dir)
    return membership.cohort_retention(h.members, h.purchases)


def membership_uplift(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Per join month, how joiners' spend changes compared with non-members'."""
    h = _history(spark, data_dir)
    return uplift.membership_uplift(h.purchases, h.members, h.menu, **rules)


def dishes_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought on one visit, and how much more often than chance."""
    return baskets.dishes_bought_together(_history(spark, data_dir).purchases)


def dish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu dishes that each card holder has not tried and would like best."""
    h = _history(spark, data_dir)
    return baskets.dish_recommendations(h.purchases, h.menu)


def report_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report runs and stream results that may be expired."""
    listings = [spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("report_runs", "changelog_epochs")]
    return retention.report_retention(*listings)

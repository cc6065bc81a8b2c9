"""Models: one segment per card holder, held-out accuracy of propensity and forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punchcard.operators import modeling
from punchcard.sources.tables import MEMBERS_SCHEMA, MENU_SCHEMA, PURCHASES_SCHEMA, History
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def history(spark, sf001):
    return History.read(spark, sf001)


def test_one_segment_per_card_holder(history):
    seg = modeling.customer_segments(history.purchases, history.menu, history.members, k=5)
    holders = (modeling.card_holder_purchases(history.purchases).select("customer_id").distinct())
    assert seg.count() == holders.count()
    assert seg.select("customer_id").distinct().count() == seg.count()
    bounds = seg.agg(F.min("segment"), F.max("segment")).first()
    assert bounds[0] >= 0 and bounds[1] < 5
    assert seg.where(F.col("customer_id") == "WALKIN").count() == 0


def test_propensity_beats_chance_on_held_out_customers(history):
    auc = modeling.propensity_holdout_auc(history.purchases, history.menu, history.members)
    assert auc > 0.6


def test_propensity_scores_only_non_members(history):
    scored = modeling.membership_propensity(history.purchases, history.menu, history.members)
    members = history.members.select("customer_id").distinct()
    assert scored.join(members, "customer_id").count() == 0
    assert scored.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0


def test_forecast_beats_zero_and_long_run_mean_on_held_out_days(history):
    daily = modeling.daily_product_units(history.purchases, history.menu)
    end = dt.date(2023, 12, 17)
    horizon = 14
    fc = modeling.product_demand_forecast(history.purchases.where(F.col("order_date") <= F.lit(end)),
                                          history.menu, horizon=horizon, end_day=end)
    actual = daily.where((F.col("order_date") > F.lit(end))
                         & (F.col("order_date") <= F.lit(end + dt.timedelta(days=horizon))))
    joined = (fc.join(actual.withColumnRenamed("order_date", "forecast_date"), ["product_id", "forecast_date"], "left")
              .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("double")))
    long_run = (daily.where(F.col("order_date") <= F.lit(end))
                .groupBy("product_id").agg((F.sum("units") / F.lit(365.0 * 3)).alias("mean")))
    scored = joined.join(long_run, "product_id", "left").na.fill(0.0, ["mean"])
    errors = scored.agg(F.avg(F.abs(F.col("units_forecast") - F.col("units"))).alias("model"),
                        F.avg(F.col("units")).alias("zero"),
                        F.avg(F.abs(F.col("mean") - F.col("units"))).alias("mean")).first()
    assert errors["model"] < errors["zero"]
    assert errors["model"] < errors["mean"]
    assert fc.select("product_id").distinct().count() * horizon == fc.count()


def test_forecast_starts_after_the_real_history_despite_mistyped_dates(spark):
    from punchcard.sources.tables import inline_rows
    # Rows made up for the test: steady daily sales in January 2023, two stray far-future dates.
    rows = [("C1", f"2023-01-{d:02d}", 1) for d in range(1, 32) for _ in range(5)]
    rows += [("C1", "2032-05-05", 1), ("C2", "2031-01-01", 1)]
    sales = inline_rows(spark, rows, "purchases")
    menu = inline_rows(spark, [(1, "sushi", 10)], "menu")
    fc = modeling.product_demand_forecast(sales, menu, horizon=3, window_days=28)
    got = sorted((r.forecast_date, round(r.units_forecast, 6)) for r in fc.collect())
    assert [d for d, _ in got] == [dt.date(2023, 2, 1), dt.date(2023, 2, 2), dt.date(2023, 2, 3)]
    assert all(abs(u - 5.0) < 1e-6 for _, u in got)


def days_of_sales(spark, first, *runs):
    """Made-up sales of ten soups and one rice a day: (days open, days closed after them) in turn."""
    from punchcard.sources.tables import inline_rows
    day, rows = dt.date.fromisoformat(first), []
    for opened, closed in runs:
        for i in range(opened):
            rows += [("C1", str(day + dt.timedelta(days=i)), 1)] * 10 + [("C2", str(day + dt.timedelta(days=i)), 2)]
        day += dt.timedelta(days=opened + closed)
    return inline_rows(spark, [*rows, ("C1", "2033-05-05", 1), ("C1", "2033-05-05", 2)], "purchases"), inline_rows(
        spark, [(1, "soup", 5), (2, "rice", 3)], "menu")


@pytest.mark.parametrize("runs, last", [(((100, 42), (14, 0)), "2013-06-05"), (((3460, 60), (30, 0)), "2022-09-20")])
def test_forecast_after_a_closure(spark, runs, last):
    sales, menu = days_of_sales(spark, "2013-01-01", *runs)
    fc = modeling.product_demand_forecast(sales, menu, horizon=7).collect()
    assert min(r["forecast_date"] for r in fc) == dt.date.fromisoformat(last) + dt.timedelta(days=1)
    assert {(r["product_id"], round(r["units_forecast"], 6)) for r in fc} == {(1, 10.0), (2, 1.0)}


def test_propensity_compares_windows_of_equal_length(history):
    rows = modeling.propensity_training_set(history.purchases, history.menu, history.members, window_days=30)
    assert {r[0] for r in rows.select("label").distinct().collect()} == {0.0, 1.0}
    assert rows.where("tenure_days > 30").count() == 0


def test_segments_tell_rare_dishes_apart(spark):
    # Made-up customers who differ in nothing but their dishes; 30 and 31 sell least.
    bought = [(f"c{i}", d) for i in range(40) for d in range(1, 9)]
    bought += [(f"{name}{i}", dish) for name, dish in (("a", 30), ("b", 31)) for i in range(15) for _ in range(8)]
    purchases = spark.createDataFrame(bought, "customer_id string, product_id long").withColumn(
        "order_date", F.lit("2021-01-05").cast("date"))
    menu = spark.createDataFrame([(d, f"dish {d}", 10) for d in [*range(1, 9), 30, 31]], "product_id long, product_name string, price int")
    members = spark.createDataFrame([], "customer_id string, join_date date")
    found: dict = {}
    for r in modeling.customer_segments(purchases, menu, members, k=3).collect():
        found.setdefault(r["customer_id"][0], set()).add(r["segment"])
    assert all(len(s) == 1 for s in found.values()) and len(set.union(*found.values())) == 3


def test_training_set_shuffles_whole_purchases_once(spark, history):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}  # as if there were many members
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        plan = plan_text(modeling.propensity_training_set(history.purchases, history.menu, history.members))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("ReadSchema: struct<customer_id:string,order_date:date,product_id:bigint>") == 1


def test_members_count_as_known_only_if_they_bought_before_joining(spark):
    day = dt.date
    purchases = spark.createDataFrame([("A", day(2021, 1, 1), 1), ("B", day(2021, 1, 5), 1), ("C", day(2021, 1, 5), None),
                                       ("D", day(2021, 1, 1), 1)], PURCHASES_SCHEMA)
    members = spark.createDataFrame([("A", day(2021, 1, 5)), ("B", day(2021, 1, 5)), ("D", None)], MEMBERS_SCHEMA)
    menu = spark.createDataFrame([(1, "ramen", 12)], MENU_SCHEMA)
    rows = modeling.propensity_training_set(purchases, menu, members).select("customer_id", "label", "purchases", "distinct_products")
    assert sorted(map(tuple, rows.collect())) == [("A", 1.0, 1, 1), ("C", 0.0, 1, 0)]

"""Models over purchase behaviour: customer segments, membership propensity, demand forecast.

Features are built with grouped aggregations (one row per customer or per
product and day), and the models are Spark ML estimators, so training and
scoring run distributed over the whole customer base.  No customer's history
is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.pricing import unit_prices
from punchcard.session import cut_lineage

# Ids that name no card holder (unnamed guests share one id).
WALK_IN_IDS = ("WALKIN",)


def card_holder_purchases(purchases: DataFrame, walk_in_ids: Sequence[str] = WALK_IN_IDS) -> DataFrame:
    """Purchases by named card holders, with a customer id and an order day."""
    keep = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    if walk_in_ids:
        keep = keep & ~F.col("customer_id").isin(*walk_in_ids)
    return purchases.where(keep)


def behaviour_features(priced: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per customer: purchases, spend, visit days, distinct products, tenure and recency.

    ``priced`` has customer_id, order_date, product_id and unit_price.
    ``as_of`` (a column or literal date) is the day recency is measured from;
    by default the customer's own last day (recency 0).  Purchases are first
    reduced to one row per customer and day and, separately, per customer and
    product, so both distinct counts are plain counts over small inputs.
    """
    days = priced.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("unit_price").alias("day_spend"))
    per_day = days.groupBy("customer_id").agg(
        F.sum("n").alias("purchases"),
        F.coalesce(F.sum("day_spend"), F.lit(0)).alias("spend"),
        F.count(F.lit(1)).alias("visit_days"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    # No filter here: both reductions then share one shuffle of the purchases.
    products = (priced.select("customer_id", "product_id").distinct()
                .groupBy("customer_id").agg(F.count("product_id").alias("distinct_products")))
    agg = per_day.join(products, "customer_id", "left").withColumn(
        "distinct_products", F.coalesce(F.col("distinct_products"), F.lit(0)))
    last = F.col("last_order")
    anchor = as_of if as_of is not None else last
    return agg.select(
        "customer_id", "purchases", "spend", "visit_days", "distinct_products",
        (F.datediff(last, F.col("first_order")) + 1).alias("tenure_days"),
        F.datediff(anchor, last).alias("recency_days"),
        (F.col("purchases") / F.col("visit_days")).alias("items_per_visit"),
        (F.col("spend") / F.col("visit_days")).alias("spend_per_visit"),
    )


def _dish_shares(purchases: DataFrame) -> DataFrame:
    """Per customer: share of purchases on each product, as one sparse vector over all products sold."""
    products = purchases.select("product_id").distinct().withColumn(
        "slot", F.row_number().over(Window.orderBy("product_id")) - 1)
    size = products.count()
    to_vector = F.udf(lambda found: Vectors.sparse(
        size, [x["slot"] for x in found], np.array([x["n"] for x in found]) / sum(x["n"] for x in found)), VectorUDT())
    counts = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n")).alias("c")
    placed = counts.join(products.alias("p"), F.col("c.product_id").eqNullSafe(F.col("p.product_id")))
    return placed.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("slot", "n"))).alias("found")).select(
        "customer_id", to_vector("found").alias("dish_shares"))


def customer_segments(purchases: DataFrame, menu: DataFrame, members: DataFrame, k: int = 6,
                      seed: int = 7, walk_in_ids: Sequence[str] = WALK_IN_IDS) -> DataFrame:
    """One segment per card holder from spending, visit frequency, recency and dish preferences.

    Features are log-scaled where heavy-tailed, standardized, and clustered with
    k-means (k-means|| initialisation).  The shares of all dishes count together as
    much as the other features, however long the menu is.  Recency counts days from the
    customer's last purchase to the end of the history; purchases dated later
    are mistyped and left out.
    Columns: customer_id, segment, is_member, spend, visit_days, recency_days, items_per_visit.
    """
    holders = card_holder_purchases(purchases, walk_in_ids)
    last_day = history_end(holders.where("order_date is not null").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("units")))
    holders = holders.where(F.col("order_date").isNull() | (F.col("order_date") <= last_day))
    priced = holders.join(unit_prices(menu), "product_id", "left")
    features = behaviour_features(priced, F.lit(last_day)).join(_dish_shares(holders), "customer_id")
    membership = (members.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
                  .withColumn("is_member", F.lit(True)))
    features = (features.join(membership, "customer_id", "left")
                .withColumn("is_member", F.coalesce(F.col("is_member"), F.lit(False))))
    numeric = ["spend", "visit_days", "purchases", "recency_days", "tenure_days"]
    logged = features.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in numeric])
    # Training makes many passes; a reliable checkpoint cuts the feature lineage
    # once, so the passes read the features instead of recomputing them.
    logged = cut_lineage(logged)
    inputs = [f"log_{c}" for c in numeric] + ["items_per_visit"]
    spread = logged.select(Summarizer.variance(F.col("dish_shares"))).first()[0].toArray()
    scale = (len(inputs) / (spread.sum() or 1.0)) ** 0.5
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="behaviour", withMean=True, withStd=True),
        ElementwiseProduct(inputCol="dish_shares", outputCol="dishes", scalingVec=Vectors.dense([scale] * len(spread))),
        VectorAssembler(inputCols=["behaviour", "dishes"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "is_member", "spend", "visit_days",
        "recency_days", "items_per_visit")


PROPENSITY_FEATURES = ["purchases", "spend", "visit_days", "distinct_products", "tenure_days",
                       "items_per_visit", "spend_per_visit"]


def propensity_training_set(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                            walk_in_ids: Sequence[str] = WALK_IN_IDS, window_days: int = 90) -> DataFrame:
    """Labelled behaviour over equally long windows, with zeros for customers who bought nothing in theirs.

    A member's window (label 1) ends before the first join day, a non-member's
    (label 0) with the history.  Members who never bought before joining are left
    out.  Columns: customer_id, label, features...
    """
    holders = card_holder_purchases(purchases, walk_in_ids)
    last_day = history_end(holders.groupBy("order_date").agg(F.count(F.lit(1)).alias("units")))
    # A members row without a date still marks a member: it is neither a positive nor a negative.
    joined = members.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("join_date").alias("join_date"), F.lit(1.0).alias("label"))
    tagged = (holders.join(joined, "customer_id", "left").fillna(0.0, ["label"])
              .withColumn("until", F.when(F.col("label") == 0, F.date_add(F.lit(last_day), 1)).otherwise(F.col("join_date"))))
    # Whether a member bought before joining shows in the first day alone, so only one row per customer meets the members.
    known = (holders.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
             .join(joined, "customer_id", "left").fillna(0.0, ["label"])
             .where((F.col("label") == 0) | (F.col("first_order") < F.col("join_date"))).select("customer_id", "label"))
    window = tagged.where((F.col("order_date") < F.col("until"))
                          & (F.col("order_date") >= F.date_sub("until", window_days)))
    features = behaviour_features(window.join(unit_prices(menu), "product_id", "left"))
    return known.join(features, "customer_id", "left").fillna(0)


def _propensity_pipeline() -> Pipeline:
    logged = [f"log_{c}" for c in PROPENSITY_FEATURES]
    return Pipeline(stages=[
        VectorAssembler(inputCols=logged, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _with_logs(df: DataFrame) -> DataFrame:
    """Add the features' logarithms, which are quicker worked out again than stored and read."""
    return df.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in PROPENSITY_FEATURES])


def membership_propensity(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                          walk_in_ids: Sequence[str] = WALK_IN_IDS) -> DataFrame:
    """Score each non-member card holder's likelihood of joining, from members' pre-join behaviour.

    A logistic regression is trained on members' behaviour in the 90 days before they
    joined against non-members' latest 90 days, then applied to the non-members.
    Purchases, spend and visit days are those of that window.
    Columns: customer_id, purchases, spend, visit_days, propensity.
    """
    training = _with_logs(cut_lineage(propensity_training_set(purchases, menu, members, walk_in_ids)))
    model = _propensity_pipeline().fit(training)
    scored = model.transform(training.where(F.col("label") == 0.0))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select("customer_id", "purchases", "spend", "visit_days", probability.alias("propensity"))


def propensity_holdout_auc(purchases: DataFrame, menu: DataFrame, members: DataFrame, seed: int = 11,
                           walk_in_ids: Sequence[str] = WALK_IN_IDS) -> float:
    """Area under the ROC curve of the propensity model on a 25% held-out split."""
    data = _with_logs(cut_lineage(propensity_training_set(purchases, menu, members, walk_in_ids)))
    train, test = data.randomSplit([0.75, 0.25], seed=seed)
    model = _propensity_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return float(evaluator.evaluate(model.transform(test)))


def daily_product_units(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units per (menu product id, order day); products missing from the menu are left out."""
    listed = menu.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return (
        purchases.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .join(listed, "product_id", "left_semi")
        .groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("units"))
    )


def history_end(daily: DataFrame, max_gap_days: int = 30) -> Column:
    """Last day of the main body of the history, as a scalar column.

    Order days are split into runs wherever more than ``max_gap_days`` pass
    without a sale, and the end is the last day of the latest run that sells at
    least a third of the usual number of units a day (the median).  So a closure does
    not end the history, however short the time since, and mistyped dates years
    away, with a few units each, do not move the end.  The running split works over
    one row per calendar day, so it stays small whatever the volume.
    """
    totals = daily.groupBy("order_date").agg(F.sum("units").alias("units"))
    by_day = Window.orderBy("order_date")
    gap = F.datediff(F.col("order_date"), F.lag("order_date").over(by_day))
    runs = (
        totals.withColumn("new_run", F.when(gap > max_gap_days, 1).otherwise(0))
        .withColumn("run", F.sum("new_run").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("run").agg(F.avg("units").alias("units"), F.max("order_date").alias("last_day"))
    )
    usual = totals.select(F.median("units")).scalar()
    return runs.where(F.col("units") >= usual / 3).agg(F.max("last_day")).scalar()


def product_demand_forecast(purchases: DataFrame, menu: DataFrame, horizon: int = 14, window_days: int = 56,
                            end_day=None) -> DataFrame:
    """Forecast daily units per menu product for ``horizon`` days after the history ends.

    The forecast is a level times a weekday factor.  Both count only days on which the
    restaurant sold anything, so a closure lowers neither.  The level lies halfway
    between the product's mean daily units in the whole history, which is steadier, and
    that over the last ``window_days`` open days, which is fresher.  The weekday factor
    compares the restaurant's sales on that weekday with its usual ones; a weekday without
    an open day in two weeks of them or more is expected to stay closed.
    Columns: product_id, forecast_date, units_forecast.
    """
    daily = daily_product_units(purchases, menu)
    end = end_day if end_day is not None else history_end(daily)
    daily = daily.where(F.col("order_date") <= F.lit(end))
    days = daily.groupBy("order_date").agg(F.sum("units").alias("units"))
    recent = days.orderBy(F.desc("order_date")).limit(window_days)
    since, n_recent, n_days = recent.select(F.min("order_date")).scalar(), recent.select(F.count("*")).scalar(), days.select(F.count("*")).scalar()
    level = daily.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum(F.when(F.col("order_date") >= F.lit(since), F.col("units")).otherwise(0)).alias("recent_units"),
    ).select("product_id", (0.5 * (F.col("units") / n_days + F.col("recent_units") / n_recent)).alias("level"))
    factor = days.groupBy(F.dayofweek("order_date").alias("weekday")).agg(
        (F.avg("units") / days.select(F.avg("units")).scalar()).alias("factor"))
    future = level.select("product_id", "level", F.explode(
        F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon))).alias("forecast_date"))
    return (
        future.withColumn("weekday", F.dayofweek("forecast_date"))
        .join(factor, "weekday", "left")
        .select("product_id", "forecast_date",
                (F.col("level") * F.coalesce("factor", F.when(n_days < 14, 1.0).otherwise(0.0))).alias("units_forecast"))
    )

"""Boosted trees whose scores are calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones in every run: those with the smallest hash of ``key``."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, always the same ones.

    They are chosen by their ids alone, so only the texts of chosen documents leave
    their tasks.  Labels that are null or have no document are ignored.
    """
    known = labels.where("label is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = sample_rows(known.select("doc_id", "label"), "doc_id", rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_isotonic(scored: DataFrame, score: str = "raw", label: str = "label") -> Callable[[Column], Column]:
    """A rising function from scores to the share of label 1 (columns of doubles), fitted by isotonic regression.

    Between the fitted steps it is linear, so different scores keep their order.
    """
    model = IsotonicRegression(featuresCol=score, labelCol=label).fit(scored.select(score, label))
    at, share = model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()

    def calibrate(value: Column) -> Column:
        steps = F.array(*[F.struct(F.lit(a).alias("at"), F.lit(s).alias("share")) for a, s in zip(at, share)])
        below = F.try_element_at(F.filter(steps, lambda x: x["at"] <= value), F.lit(-1))
        above = F.get(F.filter(steps, lambda x: x["at"] > value), F.lit(0))
        part = (value - below["at"]) / (above["at"] - below["at"])
        return F.coalesce(below["share"] + part * (above["share"] - below["share"]), below["share"], above["share"])

    return calibrate


def fit_boosted_trees(train: DataFrame, trees: int = 20, depth: int = 4, seed: int = 7) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``features`` (array of doubles) and ``label`` (0 or 1); returns a function that adds ``score``.

    A quarter of the rows, by hash of their features, is kept from the trees and
    calibrates their scores; where few rows leave either part with one label, all
    rows do both.  If one label is missing altogether there is nothing to learn, and
    every score is the label that there is, or 0.5 without any rows.
    """
    train = train.select(array_to_vector("features").alias("features"), F.col("label").cast("double"),
                         (F.pmod(F.xxhash64("features"), F.lit(4)) == 0).alias("calibrates")).cache()
    counts = {(r["label"], r["calibrates"]): r["count"] for r in train.groupBy("label", "calibrates").count().collect()}
    labels = {label for label, _ in counts}
    if len(labels) < 2:
        constant = labels.pop() if labels else 0.5
        return lambda df: df.withColumn("score", F.lit(constant))
    learn, check = (train.where("not calibrates"), train.where("calibrates")) if len(counts) == 4 else (train, train)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, stepSize=0.2, maxMemoryInMB=64).fit(learn)

    def raw(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    calibrate = fit_isotonic(raw(check))
    train.unpersist()

    def score(df: DataFrame) -> DataFrame:
        scored = raw(df.withColumn("features", array_to_vector("features")))
        return scored.withColumn("score", calibrate(F.col("raw"))).drop(
            "features", "rawPrediction", "probability", "prediction", "raw")

    return score

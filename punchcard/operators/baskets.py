"""What guests buy together on one visit, and what else they would like.

A visit is a distinct day on which a card holder bought something; a dish is in
it once, however often it was bought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.operators.modeling import card_holder_purchases
from punchcard.session import cut_lineage

#: Most dishes that customers' tastes are learned for, which bounds the model's size.
MOST_DISHES = 5_000


def dishes_bought_together(purchases: DataFrame) -> DataFrame:
    """Every pair of products that share a visit, and how much more often than chance they do.

    Visits with the same products are counted first, as most visits are small and
    alike, and only then taken apart into pairs.  The pairs of a visit are formed
    row by row from its set of products, so purchases are never joined with
    themselves and a very large visit needs no more memory than its set.

    Columns: product_a, product_b (the larger id), visits_together, visits_a, visits_b,
    lift (1: as often as if bought independently).
    """
    visits = (card_holder_purchases(purchases).where(F.col("product_id").isNotNull())
              .groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
              .groupBy("products").agg(F.count(F.lit(1)).alias("visits")))
    alone = visits.select(F.explode("products").alias("product"), "visits").groupBy("product").agg(F.sum("visits").alias("visits"))
    pairs = (visits.where(F.size("products") > 1).select(F.posexplode("products").alias("at", "product_a"), "products", "visits")
             .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"), "visits")
             .groupBy("product_a", "product_b").agg(F.sum("visits").alias("visits_together")))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product").alias(f"product_{side}"), F.col("visits").alias(f"visits_{side}")), f"product_{side}")
    total = visits.select(F.sum("visits")).scalar()
    by_chance = F.col("visits_a").cast("double") * F.col("visits_b")
    return pairs.select("product_a", "product_b", "visits_together", "visits_a", "visits_b",
                        (F.col("visits_together").cast("double") * total / by_chance).alias("lift"))


def _tastes(bought: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of all customers buy each dish, and the directions in which customers differ most.

    Customers (``dishes``: places on the menu) form the rows of a 0/1 matrix, which is
    factorised through the products of its columns (principal components), so the model
    is as large as the menu and not as the number of customers.  Every task counts, for
    each dish, the customers who also buy each other one; a last column of ones counts all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((width + 1, width + 1))
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                rows = _as_rows(part.column("dishes"), width + 1)
                rows[:, width] = 1
                both += rows.T @ rows
        for place in np.flatnonzero(both.any(1)):
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([both[place].astype(np.int64)])], ["place", "counts"])

    def add_up(counted: pa.Table) -> pa.Table:
        counts = sum(c.values.to_numpy() for c in counted.column("counts"))
        return pa.table([counted.column("place")[:1], pa.array([counts])], ["place", "counts"])

    schema = "place int, counts array<long>"
    both = np.zeros((width + 1, width + 1))
    for place, counts in bought.select("dishes").mapInArrow(count, schema).groupBy("place").applyInArrow(add_up, schema).collect():
        both[place] = counts
    n = both[width, width]
    mean = both[width, :width] / n
    covariance = (both[:width, :width] - n * np.outer(mean, mean)) / max(1, n - 1)
    return mean, np.linalg.eigh(covariance)[1][:, ::-1][:, :16]


def _rank_unseen(bought: np.ndarray, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Expected interest of customers (rows of 0 and 1) in every dish, and -1 for those they know."""
    expected = mean + (bought - mean) @ directions @ directions.T
    return np.where(bought > 0, -1, np.clip(expected, 0, None) + 1e-9 * mean)


def _as_rows(dishes: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(dishes), width))
    out[np.repeat(np.arange(len(dishes)), np.diff(dishes.offsets.to_numpy())), dishes.flatten().to_numpy()] = 1
    return out


def _useful_directions(held: DataFrame, mean: np.ndarray, directions: np.ndarray, k: int) -> int:
    """The number of directions that finds most of the dishes held back (``hidden``) among the first ``k``."""
    numbers = sorted({0, *(n for n in (1, 2, 4, 8, 16) if n <= directions.shape[1])})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                rows, hidden = _as_rows(part.column("dishes"), len(mean)), part.column("hidden").to_numpy()
                for n in numbers:
                    scores = _rank_unseen(rows, mean, directions[:, :n])
                    own = scores[np.arange(len(rows)), hidden]
                    found = ((scores > own[:, None]).sum(1) < k).sum()
                    yield pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), pa.array([found], pa.int64())], ["n", "found"])

    found = held.mapInArrow(count, "n int, found long").groupBy("n").agg(F.sum("found").alias("found")).collect()
    return max(found, key=lambda r: (r["found"], -r["n"]))["n"] if found else 0


def dish_recommendations(purchases: DataFrame, menu: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` menu dishes that each card holder has never bought and would like best.

    Customers' purchases are factorised into a few directions of taste; a dish scores
    by the share of all customers who buy it, moved by the customer's own tastes.
    One dish of every tenth customer is held back while the tastes are learned, and as many
    directions are used as find most of these again.  So where customers' tastes do
    not differ, the most popular dishes that a customer does not know are recommended.

    Columns: customer_id, rank (from 1), product_id, score.  Customers who know the
    whole menu, or bought nothing that is on it, have no rows.
    """
    dishes = [r[0] for r in menu.where("product_id is not null").select("product_id").distinct().orderBy("product_id").limit(MOST_DISHES + 1).collect()]
    if len(dishes) > MOST_DISHES:
        raise ValueError(f"tastes can be learned for at most {MOST_DISHES} dishes")
    places = menu.sparkSession.createDataFrame(list(enumerate(dishes)), "place int, product_id bigint")
    # One bit for each of 64 dishes takes a customer's purchases together before they are shuffled.
    shelves = card_holder_purchases(purchases).join(F.broadcast(places), "product_id").groupBy(
        "customer_id", F.shiftright("place", 6).alias("shelf")).agg(F.expr("bit_or(shiftleft(1L, place & 63))").alias("bits"))
    on_shelf = F.filter(F.sequence(F.col("shelf") * 64, F.col("shelf") * 64 + 63),
                        lambda place: F.bit_get("bits", place.bitwiseAND(63)) == 1)
    bought = cut_lineage(shelves.groupBy("customer_id").agg(F.array_sort(F.flatten(F.collect_list(on_shelf))).alias("dishes")))
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("product_id"), F.lit(0.0).alias("score"))

    drawn = F.pmod(F.xxhash64("customer_id", F.lit("hidden")), F.size("dishes"))
    tested = (F.pmod(F.xxhash64("customer_id"), F.lit(10)) == 0) & (F.size("dishes") > 2)
    hidden = bought.select("customer_id", "dishes", F.when(tested, F.get("dishes", drawn.cast("int"))).alias("hidden"))
    known = hidden.select(F.when(F.col("hidden").isNull(), F.col("dishes")).otherwise(
        F.array_remove("dishes", F.col("hidden"))).alias("dishes"), "hidden")
    mean, directions = _tastes(known, len(dishes))
    directions = directions[:, :_useful_directions(known.where("hidden is not null"), mean, directions, k)]

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.array(dishes)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                scores = _rank_unseen(_as_rows(part.column("dishes"), len(dishes)), mean, directions)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                customer, rank = np.nonzero(np.take_along_axis(scores, best, 1) >= 0)
                place = best[customer, rank]
                yield pa.RecordBatch.from_arrays([
                    part.column("customer_id").take(pa.array(customer)), pa.array(rank.astype(np.int32) + 1), pa.array(ids[place]),
                    pa.array(scores[customer, place])], ["customer_id", "rank", "product_id", "score"])

    return bought.mapInArrow(recommend, "customer_id string, rank int, product_id bigint, score double")

"""Mix the sources of a corpus to target weights.

Weights are given for the branches of a tree, such as domain, language and
source.  A token budget flows down from the root: each node splits its budget
among its children by weight, and what a child cannot fill goes to its siblings
first; only what a whole branch cannot fill goes to the branches beside it.
Each leaf then takes the first documents of a seeded order until its budget is
reached, going round again in further epochs if it must.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A leaf's documents are dealt into this many slots by a seeded hash.  Slots are
#: taken whole, in order; only the documents of the last one are ordered singly.
SLOTS = 4096


def _matches(names: Sequence[str], path: Sequence[str | None]) -> Column:
    out = F.lit(True)
    for name, value in zip(names, path):
        out = out & F.col(name).eqNullSafe(F.lit(value))
    return out


def _join_on_path(left: DataFrame, right: DataFrame, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Inner join on tree paths, where a null name equals a null name."""
    left, right = left.alias("l"), right.alias("r")
    on = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in names]
    return left.join(right, on).select("l.*", *[f"r.{c}" for c in columns])


def split_budget(leaves: DataFrame, names: Sequence[str], weights: Mapping[tuple, float],
                 share: float, max_epochs: int) -> DataFrame:
    """Give every leaf (columns ``names`` and ``tokens``) its part of the token budget.

    The root's budget is ``share`` of all tokens, and a node can take at most
    ``max_epochs`` times its own, branches of weight 0 not counted.  Among siblings the budget rises like water:
    children that are full before the common level stay full, and the others
    share the rest by weight.
    """
    root = Window.partitionBy(F.lit("root"))
    nodes = leaves.withColumn("budget", F.sum("tokens").over(root) * share)
    for node, value in weights.items():
        if value <= 0:
            nodes = nodes.where(~_matches(names, node))
    for depth in range(1, len(names) + 1):
        path = list(names[:depth])
        weight = F.lit(1.0)
        for node, value in weights.items():
            if len(node) == depth:
                weight = F.when(_matches(path, node), float(value)).otherwise(weight)
        siblings = Window.partitionBy(*path[:-1]) if depth > 1 else root
        children = nodes.groupBy(*path).agg(
            F.sum("tokens").cast("double").alias("own"), F.first("budget").alias("parent"))
        children = (
            children.withColumn("weight", weight).withColumn("capacity", F.col("own") * max_epochs))
        # Ordered by how soon they are full.  Taking each child in turn as the
        # first that stays open gives the common level; it is highest where true.
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), *path)
        filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        children = children.withColumn("level", (F.col("parent") - filled) / open_weight)
        children = children.withColumn("level", F.max(F.when(
            F.col("level") * F.col("weight") < F.col("capacity"), F.col("level"))).over(siblings))
        children = children.withColumn("budget", F.least("capacity", F.coalesce(
            F.col("level") * F.col("weight"), F.col("capacity"))))
        nodes = _join_on_path(nodes.drop("budget"), children, path, ["budget"])
    return nodes


def mix_to_weights(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float],
                   share: float = 0.5, max_epochs: int = 4, seed: int = 7) -> DataFrame:
    """Select documents so that the branches of a tree get their target weights.

    ``docs`` needs ``doc_id`` and ``text``.  ``levels`` gives the tree's levels
    from the top and how to find them; ``weights`` the weights of nodes by path:
    nodes not named weigh 1, a weight of 0 drops a branch.  The budget is
    ``share`` of the corpus' words.  Returns one row for each time that a document
    is to be seen: the columns of ``docs``, the levels, ``n_tokens`` and
    ``epoch`` (from 1); input columns with the names of added ones are replaced.

    A leaf's last document is the one that reaches its budget.  Documents
    without a word are never selected.  Null level values form branches of their
    own.  Rows that share a ``doc_id`` share a place in the order and are taken
    together.
    """
    names = list(levels)
    own = [c for c in docs.columns if c not in (*names, "n_tokens", "epoch")]
    placed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), *[c.alias(n) for n, c in levels.items()],
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLOTS)).cast("int").alias("slot"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"),
    ).where("n_tokens > 0")

    slots = placed.groupBy(*names, "slot").agg(F.sum("n_tokens").alias("tokens"))
    leaves = split_budget(slots.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights, share, max_epochs)
    leaves = leaves.select(
        *names, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest"))

    # Every epoch starts at a slot of its own and goes round.
    def turn(whole: Column, slot: Column) -> Column:
        return F.pmod(slot - F.pmod(F.xxhash64(F.lit(seed), whole), F.lit(SLOTS)), F.lit(SLOTS))

    def place() -> Column:
        return F.xxhash64(F.lit(seed), "whole", "doc.doc_id")

    turned = _join_on_path(slots, leaves, names, ["whole", "rest"]).withColumn("turn", turn(F.col("whole"), F.col("slot")))
    up_to = Window.partitionBy(*names).orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = turned.withColumn("before", F.coalesce(F.sum("tokens").over(up_to), F.lit(0)))
    cut = before.where("before < rest").groupBy(*names).agg(
        F.max(F.struct("turn", "before", "whole", "rest", "slot")).alias("cut")).select(*names, "cut.*")

    last = _join_on_path(placed, cut, [*names, "slot"], ["whole", "rest", "before"]).withColumn("place", place())
    so_far = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.select(*names, "place", "rest", (
        F.col("before") + F.sum("n_tokens").over(so_far)).alias("reached"))
    ends = last.groupBy(*names).agg(F.coalesce(
        F.min(F.when(F.col("reached") >= F.col("rest"), F.col("place"))), F.max("place")).alias("last_place"))

    plan = leaves.alias("l").join(cut.alias("c"), [F.col(f"l.{c}").eqNullSafe(F.col(f"c.{c}")) for c in names], "left")
    plan = plan.select("l.*", F.col("c.turn").alias("last_turn")).alias("l").join(
        ends.alias("e"), [F.col(f"l.{c}").eqNullSafe(F.col(f"e.{c}")) for c in names], "left").select("l.*", "e.last_place")
    chosen = _join_on_path(placed, plan, names, ["whole", "last_turn", "last_place"])
    here = turn(F.col("whole"), F.col("slot"))
    again = F.coalesce((here < F.col("last_turn")) | (
        (here == F.col("last_turn")) & (place() <= F.col("last_place"))), F.lit(False))
    times = F.col("whole") + again.cast("int")
    return chosen.where(times > 0).select(
        *[F.col("doc")[c].alias(c) for c in own], *names, "n_tokens",
        F.explode(F.sequence(F.lit(1), times)).alias("epoch"))

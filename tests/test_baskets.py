"""Dishes bought together and recommended; membership uplift and retention on cases worked by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from punchcard.operators import baskets, retention, uplift
from punchcard.sources.tables import inline_rows


def test_pairs_equal_brute_force_with_one_very_large_visit(spark):
    rng = np.random.default_rng(2)
    visits = {(f"C{i % 40}", f"2021-01-{i // 40 + 1:02}"): set(rng.integers(1, 30, rng.integers(1, 6)).tolist()) for i in range(400)}
    visits["C99", "2021-01-01"] = set(range(1, 700))
    rows = [(*visit, p) for visit, products in visits.items() for p in products]
    rows += rows[:50] + [("WALKIN", "2021-01-01", 1), ("WALKIN", "2021-01-01", 2), (None, "2021-01-01", 1), ("C1", None, 1), ("C1", "2021-02-01", None)]
    alone = Counter(p for v in visits.values() for p in v)
    together = Counter(pair for v in visits.values() for pair in combinations(sorted(v), 2))
    got = baskets.dishes_bought_together(inline_rows(spark, rows, "purchases")).collect()
    assert {(r[0], r[1]): tuple(r)[2:5] for r in got} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in together.items()}
    assert all(r["lift"] == pytest.approx(r[2] * len(visits) / (r[3] * r[4])) for r in got) and len(got) == len(together)


def test_recommendations_beat_the_most_popular_unseen_dish(spark):
    """Customers of five tastes buy mostly among the ten dishes of their own; one such purchase of each is held out."""
    rng = np.random.default_rng(8)
    weight = 1 / np.arange(1, 11)
    bought, held = {}, {}
    for c in range(1500):
        own = rng.choice(np.arange(10), 6, replace=False, p=weight / weight.sum()) * 5 + c % 5
        held[f"C{c}"], *rest = own.tolist()
        bought[f"C{c}"] = {*rest, *rng.integers(0, 50, 2).tolist()} - {own[0]}
    rows = [(c, "2021-01-01", p) for c, products in bought.items() for p in products]
    menu = inline_rows(spark, [(p, f"dish {p}", 5) for p in range(50)] + [(3, "again", 6)], "menu")
    got = baskets.dish_recommendations(inline_rows(spark, [*rows, ("C1", "2021-01-01", 999)], "purchases"), menu, 3).collect()
    assert len(got) == 3 * len(bought) and not [r for r in got if r["product_id"] in bought[r["customer_id"]]]
    popular = [p for p, _ in Counter(p for v in bought.values() for p in v).most_common()]
    by_popularity = sum(held[c] in [p for p in popular if p not in bought[c]][:3] for c in bought)
    assert sum(r["product_id"] == held[r["customer_id"]] for r in got) > 1.5 * by_popularity
    assert baskets.dish_recommendations(inline_rows(spark, [], "purchases"), menu).collect() == []


def test_uplift_windows_move_with_the_join_month(spark):
    members = inline_rows(spark, [("J1", "2021-04-20"), ("J1", "2022-01-01"), ("J2", "2021-02-01"), ("J3", "2021-04-01"), ("J4", None)], "members")
    menu = inline_rows(spark, [(1, "soup", 10), (2, "rice", 3)], "menu")
    bought = [("J1", "2021-01-01", 1), ("J1", "2021-04-19", 1), ("J1", "2021-07-31", 1), ("J1", "2021-07-31", 1), ("J1", "2021-08-01", 1),
              ("J2", "2021-01-31", 2), ("J3", "2021-05-01", 1), ("J4", "2021-03-01", 1),
              ("N1", "2021-01-05", 2), ("N1", "2021-03-31", 2), ("N1", "2021-05-01", 1), ("N2", "2020-12-31", 1), ("WALKIN", "2021-03-01", 1)]
    got = uplift.membership_uplift(inline_rows(spark, bought, "purchases"), members, menu).collect()
    d = dt.date
    # February: J2 spent 3 before and nothing after; N1 3 and 13, N2 10 and 0.  April: J1 10 and 20, N1 6 and 10; J3 bought nothing before.
    assert {r[0]: tuple(r)[1:] for r in got} == {d(2021, 2, 1): (1, 2, -3.0, 0.0, -3.0, False), d(2021, 4, 1): (1, 1, 10.0, 4.0, 6.0, True)}


def test_retention_keeps_what_the_latest_complete_result_needs(spark):
    runs = spark.createDataFrame([(1, "a", True, 5), (2, "a", False, 6), (3, "a", True, 7), (3, "a", True, 7), (4, "a", None, 8),
                                  (1, "b", None, 1), (2, "b", False, 1)], "run_id long, analysis string, complete boolean, stored_bytes long")
    epochs = spark.createDataFrame([
        (1, "q", "changes", True, 1), (2, "q", "snapshot", True, 2), (3, "q", "changes", None, 3), (3, "q", "changes", None, 3),
        (3, "q", "snapshot", True, None), (4, "q", "changes", True, 5), (5, "q", "snapshot", False, 6), (1, "q", "notes", True, 1),
        (1, "r", "changes", True, 1)], "epoch long, query_name string, kind string, complete boolean, stored_bytes long")
    got = sorted(map(tuple, retention.report_retention(runs, epochs).collect()))
    assert got == [("changelog_epoch", "q", 1, "changes", 1), ("changelog_epoch", "q", 2, "snapshot", 2), ("changelog_epoch", "q", 3, "changes", 3),
                   ("report_run", "a", 1, "result", 5), ("report_run", "a", 2, "result", 6)]


def test_tastes_are_the_principal_components_of_a_long_menu(spark):
    """Made-up customers over more than 64 dishes: the same tastes as from the whole matrix in one place."""
    rng = np.random.default_rng(5)
    matrix = (rng.random((300, 70)) < np.linspace(0.1, 0.8, 70)).astype(float)
    matrix[:, 10:20] = matrix[:, :1]
    bought = spark.createDataFrame([(np.flatnonzero(row).tolist(),) for row in matrix], "dishes array<int>").repartition(3)
    mean, directions = baskets._tastes(bought, 70)
    want = np.linalg.svd(matrix - matrix.mean(0), full_matrices=False)[2][:16].T
    assert np.allclose(mean, matrix.mean(0)) and np.allclose(directions @ directions.T, want @ want.T)

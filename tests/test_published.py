"""Tables published by name hold exactly the latest rows, whatever they held before."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from punchcard.operators import purchases
from punchcard.plans import ingest, published
from punchcard.sources.publish import publish_table
from punchcard.sources.tables import SCHEMAS, History, inline_rows
from tests.test_current_tables import folder_with_feed


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_tables_hold_the_given_rows_after_every_run(spark, sf0001):
    spark.sql("CREATE DATABASE published_test")
    spark.sql("CREATE TABLE published_test.menu (price INT, product_name STRING, product_id BIGINT) USING orc")
    spark.sql("INSERT INTO published_test.menu VALUES (1, 'gone tomorrow', 2)")
    history = History.read(spark, sf0001)
    for _ in range(2):
        assert published.publish_history_tables(spark, sf0001, "published_test").count() == 8
        for name, schema in SCHEMAS.items():
            assert bag(spark.table(f"published_test.{name}"), *schema.fieldNames()) == bag(getattr(history, name))
    assert spark.table("published_test.menu").columns == ["price", "product_name", "product_id"]


def test_a_failed_publication_leaves_the_table_as_it_was(spark):
    publish_table(inline_rows(spark, [("A", "2021-01-01")], "members"), "published_failure", "members")
    broken = inline_rows(spark, [("B", "2021-01-01"), ("C", "no day")], "members")
    with pytest.raises(Exception):
        publish_table(broken, "published_failure", "members")
    assert [r[0] for r in spark.table("published_failure.members").collect()] == ["A"]


def test_accounts_after_a_stop_between_the_loads(spark, sf0001, monkeypatch):
    # A line made up for the test.
    folder = folder_with_feed(spark, sf0001, [[(1, 1, "NEW-1", "2031-03-01", "1", dt.datetime(2021, 3, 1))]])
    monkeypatch.setattr(published, "load_member_feed", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        published.refresh_loyalty_accounts(spark, folder, "accounts_test")
    monkeypatch.setattr(published, "load_member_feed", lambda spark, _: inline_rows(spark, [("NEW-1", "2031-03-02"), ("NEW-2", None)], "members"))
    for _ in range(2):
        published.refresh_loyalty_accounts(spark, folder, "accounts_test")
        accounts = spark.table("accounts_test.loyalty_accounts")
        got = {r["customer_id"]: tuple(r)[1:5] for r in accounts.where("customer_id like 'NEW-%'").collect()}
        assert got == {"NEW-1": (1, 1, dt.date(2031, 3, 1), dt.date(2031, 3, 2)), "NEW-2": (0, 0, None, None)}
    assert ingest.load_purchase_feed(spark, folder).count() == 1


def test_spend_equals_customer_spend_without_a_feed(spark, sf0001):
    history = History.read(spark, sf0001)
    no_lines = history.purchases.limit(0)
    accounts = published.loyalty_accounts(history, no_lines, history.members.limit(0)).where("purchases > 0")
    spend = purchases.customer_spend(history.purchases, history.menu).where("customer_id is not null")
    assert bag(accounts, "customer_id", "spend") == bag(spend)

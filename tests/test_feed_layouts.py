"""Feeds stored as one file or as a folder of parts give the same streams."""

from __future__ import annotations

import os
import tempfile

from punchcard.operators.quality import normalized_id
from punchcard.sources.tables import append_rows, inline_rows
from punchcard.streaming.feeds import feed_stream
from punchcard.streaming.jobs import stream_load_purchase_feed


def test_a_feed_in_parts_loads_like_one_file(spark, sf0001):
    parts = tempfile.mkdtemp(prefix="punchcard-parts-")
    for table in os.listdir(sf0001):
        if table != "purchase_feed.parquet":
            os.symlink(f"{sf0001}/{table}", f"{parts}/{table}")
    spark.read.parquet(f"{sf0001}/purchase_feed.parquet").repartition(4).write.parquet(f"{parts}/purchase_feed.parquet")
    whole = tempfile.mkdtemp(prefix="punchcard-whole-")
    for table in os.listdir(sf0001):
        os.symlink(f"{sf0001}/{table}", f"{whole}/{table}")
    keys = ["batch_id", "line_no"]
    got, want = ({tuple(r) for r in stream_load_purchase_feed(spark, d).select(*keys).collect()} for d in (parts, whole))
    assert got == want and got
    assert feed_stream(spark, parts, "purchase_feed").isStreaming


def test_rows_are_appended_by_name(spark):
    spark.sql("CREATE TABLE shuffled_menu (price INT, product_name STRING, product_id BIGINT) USING parquet")
    append_rows(inline_rows(spark, [(1, "soup", 10)], "menu"), "shuffled_menu", "menu")
    row = spark.table("shuffled_menu").first()
    assert (row["product_id"], row["product_name"], row["price"]) == (1, "soup", 10)


def test_letters_without_a_single_capital_stay(spark):
    ids = spark.createDataFrame([(" straße",), ("strasse",), ("c1 ",)], "id string")
    assert [r[0] for r in ids.select(normalized_id(ids["id"])).collect()] == ["STRAßE", "STRASSE", "C1"]

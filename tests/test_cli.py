"""The command line runs a job into a new Parquet folder and refuses to overwrite it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from punchcard.__main__ import available_jobs, main
from punchcard.plans import jobs


def test_every_job_is_listed():
    listed = available_jobs()
    assert "customer_spend" in listed and "feed_batch_quality" in listed and "stream_customer_spend" in listed
    assert "report_root" not in listed


def test_job_writes_its_result_once(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/spend"
    assert main(["customer_spend", sf0001, out]) == 0
    written = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == Counter(tuple(r) for r in jobs.customer_spend(spark, sf0001).collect())
    with pytest.raises(Exception):
        main(["customer_spend", sf0001, out])


def test_rules_are_set_on_the_command_line(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/points"
    rules = ["--set", "cutoff=2022-06-30", "--set", "promo_days=14", "--set", "bonus_ids=[2]"]
    assert main(["promotion_points", sf0001, out, *rules]) == 0
    written = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    changed = jobs.promotion_points(spark, sf0001, cutoff=dt.date(2022, 6, 30), promo_days=14, bonus_ids=[2])
    assert written == Counter(tuple(r) for r in changed.collect())
    assert written != Counter(tuple(r) for r in jobs.promotion_points(spark, sf0001).collect())

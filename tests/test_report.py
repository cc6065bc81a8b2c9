"""The loyalty report writes twelve tables whose latest run equals each analysis run alone."""

from __future__ import annotations

from collections import Counter

from punchcard.plans import report
from punchcard.sources.tables import History


def test_report_writes_twelve_tables_and_reruns_replace_them(spark, sf0001, scratch_dir):
    history = History.read(spark, sf0001)
    root = f"{scratch_dir}/report"
    first = dict(tuple(r) for r in report.write_report(spark, history, root).collect())
    assert sorted(first) == sorted(report.ANALYSES)
    for name, build in report.ANALYSES.items():
        assert first[name] == build(history).count()
    second = dict(tuple(r) for r in report.write_report(spark, history, root).collect())
    assert second == first
    for name, build in report.ANALYSES.items():
        table = report.read_report_table(spark, root, name)
        assert Counter(tuple(r) for r in table.collect()) == Counter(tuple(r) for r in build(history).collect())


def test_report_tables_hold_only_the_latest_run(spark, sf0001):
    for _ in range(2):
        counts = report.loyalty_report(spark, sf0001).collect()
    assert len(counts) == 12
    for name, n in counts:
        assert spark.table(f"loyalty_report.{name}").count() == n

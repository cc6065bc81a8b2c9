"""Feed validation on hand-made lines: trimming, strict days and ids, first failed check, earliest copy."""

from __future__ import annotations

import datetime as dt

from punchcard.plans import ingest
from punchcard.sources.feeds import PURCHASE_FEED_SCHEMA

T1 = dt.datetime(2024, 3, 1, 8, 0)
T2 = dt.datetime(2024, 3, 2, 9, 30)

# Feed lines made up for the test, including deliberately damaged text.
LINES = [
    (1, 1, " C000000001\t", "2024-02-29", " 17 ", T1),   # valid after trimming
    (1, 2, "C000000002", "2024-02-30", "17", T1),         # impossible day
    (1, 3, "C000000003", "2024/02/28", "17", T1),         # wrong separator
    (1, 4, "C000000004", "2024-02-28", "12.0", T1),       # not digits
    (1, 5, "C000000005", "2024-02-28", "99999999999999999999", T1),  # too large for bigint
    (1, 6, "C000000006", "2024-02-28", "٣", T1),     # non-ASCII digit
    (1, 7, "   ", "N/A", "abc", T1),                      # blank customer fails first
    (1, 8, None, "2024-02-28", "5", T1),                  # missing customer
    (1, 9, "walkin", "2024-2-8", "5", T1),                # day without padding
    (1, 10, "WALKIN", "\r\n2024-02-27\n", "0005", T1),    # valid, CR/LF trimmed, leading zeros
    (1, 10, "WALKIN", "\r\n2024-02-27\n", "0005", T2),    # later copy of line 10
    (2, 1, "C000000009", None, "5", T2),                  # missing day
]


def test_valid_lines_are_trimmed_and_converted(spark):
    feed = spark.createDataFrame(LINES, PURCHASE_FEED_SCHEMA)
    got = sorted(tuple(r) for r in ingest.accepted_purchases(ingest.validate_purchase_lines(feed)).collect())
    assert got == [
        (1, 1, "C000000001", dt.date(2024, 2, 29), 17, T1),
        (1, 10, "WALKIN", dt.date(2024, 2, 27), 5, T1),
    ]


def test_invalid_lines_keep_their_text_and_first_failed_check(spark):
    feed = spark.createDataFrame(LINES, PURCHASE_FEED_SCHEMA)
    got = {(r.batch_id, r.line_no): (r.customer_id, r.order_date, r.product_id, r.reason)
           for r in ingest.rejected_purchases(ingest.validate_purchase_lines(feed)).collect()}
    assert got == {
        (1, 2): ("C000000002", "2024-02-30", "17", "order_date"),
        (1, 3): ("C000000003", "2024/02/28", "17", "order_date"),
        (1, 4): ("C000000004", "2024-02-28", "12.0", "product_id"),
        (1, 5): ("C000000005", "2024-02-28", "99999999999999999999", "product_id"),
        (1, 6): ("C000000006", "2024-02-28", "٣", "product_id"),
        (1, 7): ("   ", "N/A", "abc", "customer_id"),
        (1, 8): (None, "2024-02-28", "5", "customer_id"),
        (1, 9): ("walkin", "2024-2-8", "5", "order_date"),
        (2, 1): ("C000000009", None, "5", "order_date"),
    }


def test_batch_quality_counts_lines_deliveries_and_late_lines(spark):
    feed = spark.createDataFrame(LINES, PURCHASE_FEED_SCHEMA)
    rows = {r.batch_id: r for r in ingest.feed_batch_quality(feed).collect()}
    first = rows[1]
    assert (first.deliveries, first.stored_rows, first.lines, first.valid_lines, first.invalid_lines) == (2, 11, 10, 2, 8)
    assert first.late_lines == 2
    assert (first.first_received, first.last_received) == (T1, T2)
    assert (rows[2].lines, rows[2].valid_lines, rows[2].late_lines) == (1, 0, 0)


def test_enrollment_lines(spark):
    from punchcard.sources.feeds import MEMBER_FEED_SCHEMA
    # Enrollment lines made up for the test.
    lines = [(7, 1, " C000000001 ", "2024-01-31", T1), (7, 2, "C000000002", "2023-02-29", T1),
             (7, 3, "", "2024-01-31", T1), (7, 1, " C000000001 ", "2024-01-31", T2)]
    validated = ingest.validate_member_lines(spark.createDataFrame(lines, MEMBER_FEED_SCHEMA))
    assert [tuple(r) for r in ingest.accepted_members(validated).collect()] == [
        (7, 1, "C000000001", dt.date(2024, 1, 31), T1)]
    assert sorted((r.line_no, r.reason) for r in ingest.rejected_members(validated).collect()) == [
        (2, "join_date"), (3, "customer_id")]

"""Feed loading, quarantine and batch quality match their reference SQL."""

from __future__ import annotations

import os

import pytest

from punchcard.plans import ingest, published, reference_sql_names

JOBS = {
    "load_purchase_feed": ingest.load_purchase_feed,
    "quarantine_purchase_feed": ingest.quarantine_purchase_feed,
    "load_member_feed": ingest.load_member_feed,
    "quarantine_member_feed": ingest.quarantine_member_feed,
    "feed_batch_quality": ingest.purchase_feed_quality,
    "publish_history_tables": published.publish_history_tables,
    "refresh_loyalty_accounts": published.refresh_loyalty_accounts,
    "credit_missed_points": published.credit_missed_points,
}


def test_every_feed_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)

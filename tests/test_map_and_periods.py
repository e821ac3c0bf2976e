"""Box queries over the stored history, repeated messages, and distinct aircraft of long periods."""

import glob
import random

import pyarrow.parquet as pq
import pytest
from airtrail.operators.ingest import encode_messages
from airtrail.plans.common import stored
from airtrail.plans.ingest import publishable_reports
from airtrail.sources.topic import read_published, write_messages


def test_messages_sent_twice_count_once(spark, odd_dir, tmp_path):
    reports = publishable_reports(spark, odd_dir)
    for _ in range(2):
        write_messages(encode_messages(reports), str(tmp_path / "topic"), order_by=("poll_id", "pos"))
    got = read_published(spark, str(tmp_path / "topic"))
    assert got.count() == reports.count() > 0

"""Tests for running independent Spark actions concurrently."""

import time
from functools import partial
from threading import Barrier

import pytest

from thriftwatt.concurrency import run_concurrently


def test_actions_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(3, timeout=30)

    def count_range(n):
        start_barrier.wait()
        return spark.range(n).count()

    assert run_concurrently(spark, [partial(count_range, n) for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]


def test_error_is_raised_after_other_actions_complete(spark):
    completed = []

    def run_slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert completed


def test_actions_inherit_caller_job_tags_for_cancellation(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        assert all(
            "nightly" in tags for tags in run_concurrently(spark, [sc.getJobTags] * 2)
        )
    finally:
        sc.removeJobTag("nightly")

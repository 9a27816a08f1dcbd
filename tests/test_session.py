"""Tests that concurrent steps inherit the caller's job properties and finish before it exits."""

import time
from threading import Barrier

import pytest

from tillbook.session import run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_job_property():
        barrier.wait()
        return sc.getLocalProperty("tillbook.job")

    sc.setLocalProperty("tillbook.job", "load")
    assert run_concurrently(spark, get_job_property, lambda: 7, get_job_property) == [
        "load",
        7,
        "load",
    ]


def test_exception_is_raised_after_other_steps_complete(spark):
    completed = []

    def slow_step():
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed == ["slow"]

"""Test that jobs run concurrently, inherit the caller's context and propagate errors."""

import time
from threading import Barrier

import pytest

from tripweave import filesystem
from tripweave.scaling.concurrency import run_concurrently
from tripweave.scaling.scratch import create_scratch_dir, scratch_scope


def test_jobs_run_concurrently_and_inherit_tags_and_scratch_scope(spark):
    start_barrier = Barrier(3, timeout=60)

    def job(_):
        start_barrier.wait()
        assert "nightly" in spark.sparkContext.getJobTags()
        return create_scratch_dir(spark)

    spark.sparkContext.addJobTag("nightly")
    try:
        with scratch_scope():
            scratch_dirs = run_concurrently(spark, job, "abc")
            assert [
                key
                for key, path in scratch_dirs.items()
                if filesystem.exists(spark, path)
            ] == list("abc")
    finally:
        spark.sparkContext.removeJobTag("nightly")
    assert not any(filesystem.exists(spark, path) for path in scratch_dirs.values())


def test_error_is_raised_after_other_jobs_finish(spark):
    results = []

    def job(seconds):
        time.sleep(seconds)
        results.append(1 / seconds)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 0.25])
    assert results == [4]

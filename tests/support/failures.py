"""Fault injection helpers that simulate application crashes and executor loss."""

from contextlib import contextmanager
from itertools import count
from threading import Event, Thread
from unittest.mock import patch

import pytest

from jobweave.sources.filesystem import Folder


@contextmanager
def stopped_at_commit(table, number=1, after=False):
    """Inject a failure just before or after the `number`th commit to `table` and assert that the block raises it."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_fail(folder, name, text):
        should_fail = (
            folder.path.endswith(f"/{table}/_commits")
            and next(commit_counter) == number
        )
        if after or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_shuffle_output(spark, times=20):
    """Repeatedly unregister all shuffle output while the block runs, forcing Spark to recompute stages."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()
    executor_id = spark.conf.get("spark.executor.id")

    def drop_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(0.7):
                tracker.removeOutputsOnExecutor(executor_id)

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()

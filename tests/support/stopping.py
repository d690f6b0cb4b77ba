"""Fault injection helpers that simulate driver crashes and executor loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

import pytest
from pyspark.sql import SparkSession

from casemart.storage import files


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_release(n: int) -> Iterator[None]:
    """Inject and expect a crash after the block's n-th release is written but not yet published."""
    original_create_text = files.create_text
    release_counter = count(1)

    def create_or_crash(*args):
        if next(release_counter) == n:
            raise SimulatedCrash
        original_create_text(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "create_text", create_or_crash)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Repeatedly unregister all shuffle output at exponentially increasing intervals."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        for iteration in count():
            if stop_event.wait(seconds * 1.1**iteration):
                return
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()

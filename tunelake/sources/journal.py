"""An append-only log of numbered JSON files, the single source of truth for coordinating concurrent jobs."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import lru_cache, partial

from pyspark.sql import SparkSession

from tunelake.functions.clock import utc_now
from tunelake.sources import files

_CANCEL_SECONDS = 0.05


def record_file_name(number: int) -> str:
    """Return a record's file name, zero-padded so that names sort in numeric order."""
    return f"{number:012d}.json"


class Journal:
    """A log of records numbered consecutively from 1. Records are never modified or deleted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder
        self._known = 0
        self._read_text = lru_cache(maxsize=4)(partial(files.read_text, spark))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{record_file_name(number)}"

    def last_number(self) -> int:
        """Return the latest record number, or 0 if empty. Uses exponential search to avoid a directory listing."""
        number, step = self._known, 1
        while step:
            if files.exists(self._spark, self._path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._known = number
        return number

    def read(self, number: int) -> dict:
        return json.loads(self._read_text(self._path(number)))

    def try_write(self, number: int, record: dict) -> bool:
        """Write record ``number``. Return ``False`` if another writer has already created it."""
        return files.create_file_if_absent(
            self._spark, self._path(number), json.dumps(record)
        )


class AlreadyRunningError(RuntimeError):
    """Another run of the same job holds the lease."""


class LeaseLostError(RuntimeError):
    """The lease could not be renewed, so another run may have started."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease_ttl: timedelta = timedelta(minutes=10)
) -> Iterator[None]:
    """Hold a lease so that only one run of a job executes at a time.

    The lease is renewed while the block runs and released on exit. A killed run's lease expires automatically, so
    stale locks need no cleanup. If renewal fails, the block's Spark jobs are cancelled and ``LeaseLostError`` is raised.
    """
    journal = Journal(spark, folder)
    record_number = journal.last_number()

    def try_write_lease(ttl: timedelta) -> bool:
        nonlocal record_number
        written = journal.try_write(
            record_number + 1, {"held_until": (utc_now() + ttl).isoformat()}
        )
        record_number += written
        return written

    lease_held = (
        record_number
        and datetime.fromisoformat(journal.read(record_number)["held_until"])
        > utc_now()
    )
    if lease_held or not try_write_lease(lease_ttl):
        raise AlreadyRunningError(f"Another run holds the lease in {folder}.")

    sc, job_tag = spark.sparkContext, f"lease-{uuid.uuid4().hex}"
    finished, lease_lost = threading.Event(), threading.Event()

    def renew_lease() -> None:
        try:
            while not finished.wait(lease_ttl.total_seconds() / 3) and try_write_lease(
                lease_ttl
            ):
                pass
        finally:
            while not finished.is_set():
                lease_lost.set()
                sc.cancelJobsWithTag(job_tag)
                finished.wait(_CANCEL_SECONDS)

    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    sc.addJobTag(job_tag)
    renewal_thread.start()
    try:
        yield
    finally:
        finished.set()
        renewal_thread.join()
        sc.removeJobTag(job_tag)
        if lease_lost.is_set() or not try_write_lease(timedelta(0)):
            raise LeaseLostError(f"This run lost its lease in {folder}.")

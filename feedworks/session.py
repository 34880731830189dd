"""Spark session setup, configuration helpers and concurrent execution of job steps."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# One open writer per table lets a task route rows to several tables without sorting them. This is
# set session-wide, since a write fails if the value is lowered between planning and execution.
_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving unspecified settings to ``spark-submit``.

    When not launched by ``spark-submit``, the Spark UI is disabled unless ``settings`` enables it.
    """
    is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    defaults = {} if is_submitted else {"spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName("feedworks").config(
        map=defaults | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(
        _MAX_CONCURRENT_WRITERS, spark.conf.get(_MAX_CONCURRENT_WRITERS, "4")
    )
    return spark


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return settings that point ``s3a://`` URIs at a self-hosted, S3-compatible store.

    Such stores expect path-style rather than virtual-hosted-style access. Credentials are not
    included: the connector resolves them through its default provider chain.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of the block, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Returns results in input order. Waits for all steps to finish, even if one fails.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]

"""Shared plumbing of the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starmart.operators.changes import apply_feeds
from starmart.operators.quarantine import applicable
from starmart.session import apply_defaults
from starmart.sources.tables import Feeds, Sources


def run_start() -> dt.datetime:
    """The run's start time: one value stamped on every row a run writes."""
    return dt.datetime.now(dt.timezone.utc)


def sources(spark: SparkSession, source_dir: str) -> Sources:
    apply_defaults(spark)
    return Sources.read(spark, source_dir)


def feeds(spark: SparkSession, source_dir: str) -> Feeds:
    apply_defaults(spark)
    return Feeds.read(spark, source_dir)


def changed_sources(src: Sources, fd: Feeds) -> Sources:
    """The sources after all three change feeds (highest change_seq wins per key).

    Malformed changes are left out, so their rows stay as earlier changes made them.
    """
    return apply_feeds(src, applicable(fd))

"""Hash bucketing for stored tables, so a job that touches a few keys can skip files that cannot contain them.

The bucket count scales with the size of the writing job and is stored alongside each row's bucket id. It is always a
power of two, so one list of bucket ids at the finest granularity (``FINEST_BUCKETS``) locates the rows in every commit,
regardless of the bucket count that commit was written with.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.settings import SHUFFLE_PARTITIONS

BUCKET_COLUMNS = ("buckets", "bucket")
FEWEST_BUCKETS, FINEST_BUCKETS = 8, 4096
TASKS_PER_BUCKET = 16


def finest_bucket(key: Column | str) -> Column:
    return F.pmod(F.hash(key), F.lit(FINEST_BUCKETS))


def collect_affected_buckets(key: Column | str) -> Column:
    """Return an aggregate that collects the keys' distinct finest-grained bucket ids (at most ``FINEST_BUCKETS``)."""
    return F.collect_set(finest_bucket(key))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count this session uses for writes."""
    target_count = int(spark.conf.get(SHUFFLE_PARTITIONS)) // TASKS_PER_BUCKET
    return min(max(1 << target_count.bit_length() >> 1, FEWEST_BUCKETS), FINEST_BUCKETS)


def add_bucket_columns(df: DataFrame, key: Column | str) -> DataFrame:
    """Add the ``BUCKET_COLUMNS``: the bucket count and each row's bucket id."""
    bucket_count = get_bucket_count(df.sparkSession)
    return df.withColumns(
        {"buckets": F.lit(bucket_count), "bucket": finest_bucket(key) % bucket_count}
    )


def build_bucket_filter(finest_bucket_ids: Collection[int]) -> Column:
    """Build a predicate on the ``BUCKET_COLUMNS`` that matches rows that may belong to ``finest_bucket_ids``."""
    # The flag for bucket b of n is at index n + b. One string is much faster to plan than thousands of literals.
    flags = ["0"] * (2 * FINEST_BUCKETS)
    bucket_count = FEWEST_BUCKETS
    while bucket_count <= FINEST_BUCKETS:
        for bucket_id in finest_bucket_ids:
            flags[bucket_count + bucket_id % bucket_count] = "1"
        bucket_count *= 2
    return F.expr(f"substring('{''.join(flags)}', buckets + bucket + 1, 1) = '1'")

"""Skew-resistant joins that keep tasks balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans.lineage import materialize, snapshot
from reelrank.plans.settings import SHUFFLE_PARTITIONS, choose_partition_count

TILE_ROWS = 256
MIN_PAIRS_PER_TASK = 200_000
MAX_PAIRS_PER_TASK = 20_000_000


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. The explicit count stops Spark from coalescing partitions while they are small."""
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to a ``lookup`` table with few rows per key (inner, left, semi or anti).

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails whenever ``lookup`` was just aggregated by the
    join key. Null-safe equality partitions by a derived key that no adjacent operator shares, so the split
    is always allowed.

    Spark broadcasts ``lookup`` if it is small enough. To prevent it from broadcasting ``df`` just because it
    compresses well, an inner join is written as a left join, which only broadcasts its right side, plus a filter.
    Filter ``lookup`` before the join: a later filter on its columns lets Catalyst convert it back to an inner join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_looked_up_{key}" for key in keys}
    not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    join_cond = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = df.join(
        lookup.filter(not_null).withColumnsRenamed(aliases),
        F.expr(join_cond),
        how.replace("inner", "left"),
    )
    return (
        joined.filter(f"{not_null} AND {join_cond}") if how == "inner" else joined
    ).drop(*aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join with output balanced across tasks. ``key`` must be the only shared column.

    A key with many rows on both sides has a small input but a huge output, which size-based skew detection misses.
    Its rows are salted into bands of about ``tile_rows`` on each side, and each pair of bands (a tile) becomes a
    separate join key. The salt is independent of row content, so duplicate rows are distributed too.
    """
    salted = _add_salt(
        left.selectExpr("*", "true AS is_left").unionByName(
            right, allowMissingColumns=True
        ),
        key,
    )
    counts = salted.groupBy(key).agg(
        F.expr("count(is_left) AS lefts"), F.expr("count_if(is_left IS NULL) AS rights")
    )
    salted_left = salted.filter("is_left").select(*left.columns, "lot")
    salted_right = salted.filter("is_left IS NULL").select(*right.columns, "lot")
    return _join_tiles(salted_left, salted_right, key, counts, tile_rows, wanted="true")


def tiled_self_join(
    df: DataFrame, key: str, member_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of a key's distinct members once, as ``low`` and ``high``. Only half of the tiles are joined."""
    salted = _add_salt(df.select(key, member_col), key)
    counts = salted.groupBy(key).agg(
        F.expr("count(*) AS lefts"), F.expr("count(*) AS rights")
    )
    sides = (salted.withColumnRenamed(member_col, name) for name in ("one", "other"))
    pairs = _join_tiles(
        *sides,
        key,
        counts,
        tile_rows,
        "left_band <= right_band",
        "left_band < right_band OR one < other",
    )
    return pairs.selectExpr(
        key, "least(one, other) AS low", "greatest(one, other) AS high"
    )


def _add_salt(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys and add the salt column ``lot``, materialized so task retries assign rows to the same bands."""
    return materialize(
        df.dropna(subset=key).withColumn("lot", F.hash(F.monotonically_increasing_id()))
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    counts: DataFrame,
    tile_rows: int,
    wanted: str,
    pair_filter: str = "true",
) -> DataFrame:
    """Join the tiles matching the ``wanted`` predicate and return the pairs matching ``pair_filter``.

    ``counts`` holds each key's row count per side, in ``lefts`` and ``rights``.
    """
    matched = snapshot(
        counts.filter("least(lefts, rights) > 0"),
        pairs=F.expr("zeroifnull(sum(double(lefts) * rights))"),
    )
    hot_keys = matched.rows.filter(f"greatest(lefts, rights) > {tile_rows}").selectExpr(
        key,
        f"int(ceil(lefts / {tile_rows})) AS left_bands",
        f"int(ceil(rights / {tile_rows})) AS right_bands",
    )
    num_partitions = choose_partition_count(
        left.sparkSession,
        matched.metrics["pairs"],
        MIN_PAIRS_PER_TASK,
        MAX_PAIRS_PER_TASK,
    )
    join_keys = [key, "left_band", "right_band"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        band_expr = f"pmod(lot, coalesce({side}_bands, 1)) AS {side}_band"
        replicate_expr = f"explode(sequence(0, coalesce({other_side}_bands, 1) - 1)) AS {other_side}_band"
        banded = lookup_join(df, hot_keys, key, "left").selectExpr(
            *df.drop("lot").columns, band_expr, replicate_expr
        )
        return banded.filter(wanted).repartition(num_partitions, *join_keys)

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), join_keys
    )
    return joined.filter(pair_filter).drop(*join_keys[1:])

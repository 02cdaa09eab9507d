"""Tests for the query plan helpers, covering correctness and load balancing under key skew."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelrank.errors import ConfigurationError
from reelrank.plans.joins import lookup_join, tiled_join, tiled_self_join
from reelrank.plans.lineage import (
    IterationCheckpointer,
    checkpoint,
    materialize,
    snapshot,
    tidy,
)
from reelrank.plans.ordering import (
    assign_range_blocks,
    sort_for_write,
    add_running_totals,
    top_n_per_group,
)
from reelrank.plans.settings import fixed_partitioning
from reelrank.plans.workspace import create_scratch_path, ensure_checkpoint_dir
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)


def max_partition_fraction(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join_including_null_keys(spark, how):
    left = table(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (0, "d"), (None, "e")],
        "key INT, x STRING",
    )
    right = table(
        spark, [(1, "p"), (1, "q"), (3, "r"), (None, "s")], "key INT, y STRING"
    )
    assert collect_sorted_rows(
        lookup_join(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_lookup_join_triggers_aqe_skew_handling_where_plain_join_does_not(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    entities = (
        spark.range(90_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )

    def get_aggregation_plan(joined_df):
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("payload").alias("payload"), F.max("value").alias("value")
        )
        return get_executed_plan(aggregated_df.filter("payload = value"))

    assert "skew=true" in get_aggregation_plan(lookup_join(facts, entities, "key"))
    assert "skew=true" not in get_aggregation_plan(facts.join(entities, "key"))


def test_lookup_join_broadcasts_right_side_even_if_left_is_smaller(spark):
    plan = get_executed_plan(
        lookup_join(
            spark.range(3), spark.range(1000).selectExpr("id", "id AS value"), "id"
        )
    )
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_tiled_join_returns_each_pair_once(spark, like_a_cluster):
    rng = random.Random(3)
    left = table(
        spark,
        [(rng.choice([0, 0, 1, 2, None]), n % 70) for n in range(90)],
        "key INT, x INT",
    )
    right = table(
        spark,
        [(rng.choice([0, 0, 0, 1, 3, None]), n) for n in range(60)],
        "key INT, y INT",
    )
    assert collect_sorted_rows(
        tiled_join(left, right, "key", tile_rows=8)
    ) == collect_sorted_rows(left.join(right, "key"))


def test_tiled_join_distributes_hot_key_across_partitions(spark, like_a_cluster):
    left, right = (
        spark.range(3000).selectExpr("0 AS key", f"id AS {name}") for name in "xy"
    )
    assert (
        max_partition_fraction(tiled_join(left, right, "key"), F.spark_partition_id())
        < 0.25
    )


def test_tiled_self_join_returns_each_unordered_pair_once(spark):
    members = spark.range(43).selectExpr("int(id < 40) AS key", "id")
    expected = [(0, *pair) for pair in combinations(range(40, 43), 2)] + [
        (1, *p) for p in combinations(range(40), 2)
    ]
    assert (
        collect_sorted_rows(tiled_self_join(members, "key", "id", tile_rows=8))
        == expected
    )


def test_sort_for_write_rejects_too_many_part_files_to_sort_by_name(spark):
    with pytest.raises(ValueError, match="part files"):
        sort_for_write(spark.range(1), ["id"], 100_001)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_carry_over_between_blocks(spark, like_a_cluster, keys):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", "hot", "a", "z", str(n)]), n, rng.randrange(-5, 9))
        for n in range(500)
    ]
    totals, expected = Counter(), []
    for key, order, amount in reversed(rows):
        totals[key if keys else ""] += amount
        expected.append((key, order, amount, totals[key if keys else ""]))
    source_df = table(spark, rows, "key STRING, n INT, amount INT")
    assert_same_rows(
        collect_sorted_rows(
            add_running_totals(source_df, keys, [F.desc("n")], total=F.col("amount"))
        ),
        expected,
    )


def test_range_blocks_split_single_group_evenly(spark, like_a_cluster):
    blocked_df = assign_range_blocks(
        spark.range(7000).withColumn("key", F.lit(1)), ["key"], ["id"]
    )
    assert max_partition_fraction(blocked_df, F.col("block")) < 0.25


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "2, Partial" in get_executed_plan(top_df)


def test_snapshot_is_stored_in_checkpoint_dir_until_released(spark):
    saved = snapshot(spark.range(5), total=F.sum("id"))
    files = [Path(urlparse(uri).path) for uri in saved.rows.inputFiles()]
    assert saved.metrics == {"count": 5, "total": 10}
    assert all(
        file.is_relative_to(urlparse(ensure_checkpoint_dir(spark)).path)
        for file in files
    )
    saved.release()
    assert files and not any(file.exists() for file in files)


def test_tidy_retains_only_checkpoints_referenced_by_result(spark):
    def list_checkpoints():
        scratch_dir = Path(urlparse(create_scratch_path(spark, "any")).path).parent
        return {
            *scratch_dir.glob("table-*"),
            *Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"),
        }

    @tidy
    def build_result():
        materialized_df = materialize(materialize(checkpoint(spark.range(3), 1).rows))
        max_id = materialize(spark.range(9)).agg(F.max("id")).scalar()
        return materialized_df.union(checkpoint(spark.range(1), 1).rows).select(
            F.col("id") + max_id
        )

    checkpoints_before = list_checkpoints()
    assert (
        tidy(lambda: build_result().count())() == 4
        and list_checkpoints() <= checkpoints_before
    )
    assert (
        collect_sorted_rows(build_result()) == [(8,), (8,), (9,), (10,)]
        and len(list_checkpoints() - checkpoints_before) == 3
    )


def test_iteration_checkpointer_truncates_self_join_lineage_and_retains_one_checkpoint(
    spark,
):
    ensure_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    checkpointer = IterationCheckpointer(2)
    df = spark.range(4).withColumn("n", F.lit(0))
    for _ in range(40):
        df = checkpointer.advance(
            df.select("id").join(df.selectExpr("id", "n + 1 AS n"), "id")
        ).rows
    assert collect_sorted_rows(df) == [(vertex, 40) for vertex in range(4)]
    assert len(set(checkpoint_dir.glob("rdd-*")) - checkpoints_before) == 1


def test_fixed_partitioning_restores_session_config_after_error(spark):
    conf_before = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), fixed_partitioning(spark, 99):
        raise ZeroDivisionError
    assert spark.conf.getAll == conf_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        create_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")

"""Generic transformations for building nested documents from ordered records."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.plans.ordering import add_row_numbers


def keep_last_per_key(df: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the highest ``order`` value.

    Uses an aggregate rather than a window, so every task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), order).alias("last"))
        .select(key, "last.*")
    )


def collect_structs(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    output_col: str,
    order: str = "line_no",
) -> DataFrame:
    """Collect ``fields`` into one ordered array of structs per key, keeping duplicates.

    Each array is a single value and must fit in one task. Use this only when the array itself is the result,
    and use ``collect_struct_pages`` when a key may have too many rows for one task.
    """
    return df.groupBy(key).agg(_collect_ordered_array(fields, order).alias(output_col))


def collect_struct_pages(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    output_col: str,
    page_size: int,
    order: str = "line_no",
) -> DataFrame:
    """Like ``collect_structs``, but in numbered pages of ``page_size`` elements, so no task has to hold a whole key."""
    if page_size < 1:
        raise ValueError("a page must hold at least one element")
    page = F.expr(f"(position - 1) div {page_size} + 1 AS page")
    return (
        add_row_numbers(df, [key], [order])
        .groupBy(key, page)
        .agg(_collect_ordered_array(fields, "position").alias(output_col))
    )


def _collect_ordered_array(fields: Sequence[str], order: str) -> Column:
    return F.sort_array(
        F.collect_list(F.struct(order, F.struct(*fields).alias("item")))
    )["item"]


def attach_arrays(parents: DataFrame, arrays: DataFrame, key: str) -> DataFrame:
    """Left-join the arrays from ``collect_structs`` to their parent rows, replacing nulls with empty arrays."""
    filled_cols = {
        name: F.coalesce(name, F.array()) for name in arrays.columns if name != key
    }
    return parents.join(arrays, key, "left").withColumns(filled_cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

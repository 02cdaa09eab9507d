"""Vertex groupings stored as (``id``, ``label``) tables. Labels can be skewed: one group may hold most vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, tidy

POINTER_HOPS = 3


def with_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, dropping links with an endpoint that is not in ``labels``."""
    for endpoint in ("src", "dst"):
        links = lookup_join(
            links,
            labels.selectExpr(f"id AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return links


def relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap labels using ``label_mapping``, leaving unmapped labels unchanged."""
    joined = lookup_join(
        labels,
        label_mapping.selectExpr("id AS label", "label AS later"),
        "label",
        "left",
    )
    return joined.selectExpr("id", "coalesce(later, label) AS label")


@tidy
def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Label each vertex by following the (``id``, ``next``) pointers for a fixed number of hops.

    Chains of preferred-neighbour pointers end in a 2-cycle, so the label is the smaller of the last two
    vertices visited. Longer chains are simply split into several groups.
    """
    successors = materialize(pointers.selectExpr("id AS here", "next"))
    walk = successors.selectExpr("here AS id", "next")
    for _ in range(POINTER_HOPS):
        walk = lookup_join(walk.selectExpr("id", "next AS here"), successors, "here")
    return materialize(walk.selectExpr("id", "least(here, next) AS label"))


def assign_group_ids(labels: DataFrame, output_col: str) -> DataFrame:
    """Replace ``label`` with the group's smallest id in ``output_col`` and its size in ``<output_col>_size``."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias(output_col), F.count("*").alias(f"{output_col}_size")
    )
    return lookup_join(labels, groups, "label").drop("label")

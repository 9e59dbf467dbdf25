"""Group rows by the connected components of their content links, and select a leader (canonical row) per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize


def precedence_key(row_id: Column, content: Column) -> Column:
    """Build a unique row key that sorts by id, nulls last. It is non-deterministic, so materialize it before use."""
    tiebreaker = monotonically_increasing_id()
    return struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        content.alias("content"),
        tiebreaker.alias("place"),
    )


def find_group_leaders(contents_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each ``content`` in a multi-row group with its ``leader``, the group's smallest precedence key.

    ``contents_df`` has one row per ``content`` with its row count (``copies``) and smallest precedence key
    (``first``). ``links_df`` holds the edges between ``content`` and ``other``.
    """
    components_df = connected_components(
        links_df, "content", "other"
    ).withColumnRenamed("node", "content")
    members_df = components_df.union(
        components_df.selectExpr("component AS content", "component").distinct()
    )
    grouped_df = (
        contents_df.select("content", "copies", "first")
        .join(members_df, "content", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("content", "first", "coalesce(component, content) AS component")
    )
    grouped_df = materialize(grouped_df, "grouped-contents")
    leaders_df = materialize(
        grouped_df.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    return lookup_join(
        grouped_df, leaders_df, ["component"], spread_by="content"
    ).select("content", "leader")

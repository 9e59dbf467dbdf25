"""Cluster master codes that belong to the same person, such as rehires, by shared ID cards and login accounts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, translate, when

from tallyhouse.functions.text import fold_ascii
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.merge import is_active
from tallyhouse.sources.workspace import materialize


def normalize_identifiers() -> dict[str, Column]:
    """Return expressions that normalize the ID card and login account, mapping placeholders to null."""
    digits = translate("idcard", "- ", "")
    return {
        "idcard": when(digits.rlike(r"\A(?!0{13})[0-9]{13}\z"), digits),
        "login_account": fold_ascii("login_account"),
    }


def link_to_min_code(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return edges from each ``officer_code`` to ``first_code``, the smallest code for each key it shares.

    Self-loops are dropped. This gives the same connectivity as linking every pair, with one edge per row and key.
    """
    key_values = (
        df.select(
            "officer_code", *(value.alias(key_name) for key_name, value in keys.items())
        )
        .unpivot("officer_code", None, "kind", "value")
        .filter("value IS NOT NULL")
    )
    key_stats = key_values.groupBy("kind", "value").agg(
        F.min("officer_code").alias("first_code"), count("*").alias("n")
    )
    shared_keys = materialize(key_stats.filter("n > 1").drop("n"), "shared-keys")
    edges = lookup_join(
        key_values,
        shared_keys,
        ["kind", "value"],
        spread_by="officer_code",
        how="inner",
    )
    return edges.filter("officer_code <> first_code").select(
        "officer_code", "first_code"
    )


def build_identity_clusters(master: DataFrame) -> DataFrame:
    """Assign each code to its connected component, using the component's smallest code as the cluster ID."""
    components = connected_components(
        link_to_min_code(master, normalize_identifiers()), "officer_code", "first_code"
    )
    codes = master.select("officer_code", is_active().alias("is_active"))
    members = components.selectExpr(
        "node AS officer_code", "component AS cluster_code"
    ).union(
        components.select("component").distinct().selectExpr("component", "component")
    )
    cluster_sizes = (
        members.join(codes, "officer_code")
        .groupBy("cluster_code")
        .agg(
            count("*").alias("cluster_size"),
            count_if("is_active").alias("active_codes"),
        )
    )
    enriched = lookup_join(
        members,
        materialize(cluster_sizes, "cluster-sizes"),
        ["cluster_code"],
        "officer_code",
    )
    return codes.join(enriched, "officer_code", "left").selectExpr(
        "officer_code",
        "coalesce(cluster_code, officer_code) AS cluster_code",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(active_codes, CAST(is_active AS bigint)) AS active_codes",
    )

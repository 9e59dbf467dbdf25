"""Queries that detect duplicate people in a data folder's personnel master."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.identity.clusters import build_identity_clusters
from tallyhouse.plans.identity.match_model import score_match_candidates
from tallyhouse.plans.identity.similar_names import find_similar_names
from tallyhouse.sources.data_folder import read_table


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each person's codes by transitively linking shared ID cards and login accounts."""
    return build_identity_clusters(read_table(spark, data_dir, "personnel_master"))


def person_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes whose name is identical to, or one edit away from, another code's name."""
    return find_similar_names(read_table(spark, data_dir, "personnel_master"))


def person_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate code pairs with their estimated match probability, for manual review."""
    return score_match_candidates(read_table(spark, data_dir, "personnel_master"))

"""K-means clustering of sources by their normalized weekly case curves."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, sort_array

from tallyhouse.functions.times import week_start
from tallyhouse.plans.daily.series import current_figures
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

_MOST_STEPS = 1000


def curve_shapes(daily: DataFrame) -> DataFrame:
    """Return ``cases``, ``peak_week`` and weekly case shares (``shape``) for each source with positive counts.

    ``shape`` has one entry per calendar week in the table, so its length is independent of the number of sources.
    """
    weeks = daily.agg(sort_array(collect_set(week_start("txn_date")))).scalar()
    return (
        current_figures(daily, ["new_case"])
        .filter("new_case > 0")
        .groupBy("source_id", week_start("txn_date").alias("week"))
        .agg(F.sum("new_case").alias("cases"))
        .groupBy("source_id")
        .agg(
            expr("sum(cases) AS cases"),
            expr("min_by(week, (-cases, week)) AS peak_week"),
            expr("map_from_entries(collect_list((week, cases))) AS weekly"),
        )
        .withColumn("weeks", weeks)
        .selectExpr(
            "* EXCEPT (weekly, weeks)",
            "transform(weeks, w -> zeroifnull(weekly[w]) / cases) AS shape",
        )
    )


def curve_clusters(daily: DataFrame, n_clusters: int = 4, n_init: int = 3) -> DataFrame:
    """Return each source's k-means ``cluster_id`` and its Euclidean ``distance`` from the cluster centroid.

    A single initialization often merges two waves into one cluster, so the lowest-cost of ``n_init`` runs is used.
    """
    shapes = materialize(curve_shapes(daily), "curve-shapes")
    if shapes.isEmpty():
        return shapes.selectExpr(
            "* EXCEPT (shape)", "0 AS cluster_id", "0D AS distance"
        )

    vectors = shapes.withColumn("features", array_to_vector(col("shape")))
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=_MOST_STEPS, predictionCol="cluster_id")
        for seed in range(n_init)
    ]
    fit = inheritable_thread_target(daily.sparkSession)(
        lambda estimator: estimator.fit(vectors)
    )
    with ThreadPoolExecutor(n_init) as pool:
        best_model = min(
            pool.map(fit, estimators), key=lambda model: model.summary.trainingCost
        )
    if best_model.summary.numIter >= _MOST_STEPS:
        log.warning("the curve clusters have not converged after %d steps", _MOST_STEPS)
    assignments = best_model.transform(vectors)

    # Recompute the few centroids, because the model's are from the iteration before its final assignment.
    mean_shape = vector_to_array(Summarizer.mean(col("features")))
    centroids = assignments.groupBy("cluster_id").agg(mean_shape.alias("centre"))
    squared_diffs_sql = (
        "zip_with(shape, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return assignments.join(broadcast(centroids), "cluster_id").selectExpr(
        "source_id",
        "cases",
        "peak_week",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )

"""K-means customer clustering, as an alternative to the fixed segments.

Random initialisation would depend on the table's partitioning. Clusters are instead initialised from
spend quantiles, which k-means can only improve on, and means are summed in fixed point, so results
are deterministic. Each iteration is a single pass that returns one row per cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ModelConvergenceError
from orderloom.operators.ordering import with_row_number
from orderloom.operators.scoring import min_max_scale

Centres = dict[int, tuple[float, ...]]

AXES = {
    "spend": "total_spent",
    "orders": "total_orders",
    "value": "avg_order_value",
    "tenure": "customer_tenure_days",
}
FIXED_POINT = 2**50


def cluster_customers(
    customers: DataFrame,
    num_clusters: int = 5,
    settled_share: float = 0.98,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each customer's ``cluster_id`` and ``distance`` to the cluster mean, using log-scaled features.

    The model converges once the fraction of customers nearest to their own cluster's mean reaches
    ``settled_share``. Raises ``ModelConvergenceError`` if it does not converge within ``max_iterations``.
    """
    log_features = {
        axis: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for axis, name in AXES.items()
    }
    scaled = min_max_scale(customers, log_features).select(
        "customer_id", "total_spent", *AXES
    )
    points = with_row_number(scaled, ["total_spent", "customer_id"], "place")
    num_customers = customers.count()
    if num_customers == 0:
        return points.selectExpr("customer_id", "0 AS cluster_id", "0D AS distance")

    spend_quantile = F.expr(f"int(place * {num_clusters} DIV {num_customers})")
    initial_centres, _ = _compute_cluster_means(points, spend_quantile, spend_quantile)
    assignment = _nearest_centre(initial_centres)
    means, _ = _compute_cluster_means(points, assignment, assignment)
    for _ in range(max_iterations):
        centres = means | _reseed_empty_cluster(points, assignment, means, num_clusters)
        next_assignment = _nearest_centre(centres)
        next_means, num_unchanged = _compute_cluster_means(
            points, next_assignment, assignment
        )
        if centres == means and num_unchanged >= settled_share * num_customers:
            break
        assignment, means = next_assignment, next_means
    else:
        raise ModelConvergenceError(
            f"The customer groups have not settled after {max_iterations} iterations."
        )
    clustered = points.withColumn("cluster_id", assignment)
    return clustered.select(
        "customer_id",
        "cluster_id",
        F.sqrt(_squared_distance_to_assigned_centre(means)).alias("distance"),
    )


def _squared_distance(centre: tuple[float, ...]) -> str:
    return " + ".join(
        f"pow({axis} - {coordinate!r}D, 2)" for axis, coordinate in zip(AXES, centre)
    )


def _nearest_centre(centres: Centres) -> Column:
    distances = {
        cluster_id: _squared_distance(centre)
        for cluster_id, centre in sorted(centres.items())
    }
    branches = " ".join(
        f"WHEN {distance} THEN {cluster_id}"
        for cluster_id, distance in distances.items()
    )
    return F.expr(
        f"CASE least(double('inf'), {', '.join(distances.values())}) {branches} END"
    )


def _squared_distance_to_assigned_centre(centres: Centres) -> Column:
    branches = " ".join(
        f"WHEN {cluster_id} THEN {_squared_distance(centre)}"
        for cluster_id, centre in centres.items()
    )
    return F.expr(f"CASE cluster_id {branches} END")


def _compute_cluster_means(
    points: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[Centres, int]:
    """Return each cluster's mean and the number of points whose cluster is unchanged from ``prev_assignment``."""
    sums = [
        F.expr(f"sum(cast(bigint(rint({axis} * {FIXED_POINT})) AS decimal(18,0)))")
        for axis in AXES
    ]
    grouped = points.withColumn("cluster_id", assignment).groupBy("cluster_id")
    rows = grouped.agg(
        F.count("*"), F.count_if(F.col("cluster_id") == prev_assignment), *sums
    ).collect()
    means = {
        cluster_id: tuple(int(value) / (size * FIXED_POINT) for value in values)
        for cluster_id, size, _, *values in rows
    }
    return means, sum(row[2] for row in rows)


def _reseed_empty_cluster(
    points: DataFrame, assignment: Column, means: Centres, num_clusters: int
) -> Centres:
    """Reseed one empty cluster, if any, with the farthest outlier among clusters with multiple distinct points."""
    empty_clusters = sorted(set(range(num_clusters)) - set(means))
    if not empty_clusters:
        return {}
    point = F.struct(*AXES)
    cluster_stats = (
        points.withColumn("cluster_id", assignment)
        .groupBy("cluster_id")
        .agg(
            F.max(F.struct(_squared_distance_to_assigned_centre(means), *AXES)).alias(
                "outlier"
            ),
            (F.min(point) != F.max(point)).alias("can_split"),
        )
    )
    outliers = [
        tuple(row.outlier) for row in cluster_stats.filter("can_split").collect()
    ]
    return {empty_clusters[0]: max(outliers)[1:]} if outliers else {}

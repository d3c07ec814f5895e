"""Customer models: repeat purchase prediction and segmentation."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from statistics import median

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.functions.dates import is_in_dates
from slicehouse.marts.customers import summarize_order_activity
from slicehouse.scratch import materialize, materialize_with_metrics
from slicehouse.session import run_concurrently

LOOKBACK_DAYS = (7, 14, 28, 56)
# Days above this multiple of the median daily order count are bulk imports, not organic activity.
BULK_FACTOR = 5
# Each training cutoff precedes the prediction cutoff by one horizon plus this many days.
TRAINING_CUTOFF_OFFSETS = (0, 7)
SEGMENT_SEEDS = (1, 2, 3)

Point = tuple[float, ...]


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each existing customer's `probability` of ordering in `horizon_days` from `cutoff`.

    A logistic regression is trained at earlier cutoffs whose labels were already known at `cutoff`.
    Orders on or after `cutoff` only populate the `ordered_again` label, for evaluation.
    """
    daily_orders = materialize(
        orders.groupBy("customer_id", "order_date").count().dropna()
    )
    daily_orders = daily_orders.withColumn(
        "is_bulk", is_in_dates("order_date", _find_bulk_days(daily_orders, cutoff))
    )
    training_sets = (
        _build_features_and_labels(
            daily_orders, cutoff - timedelta(days=horizon_days + offset), horizon_days
        )
        for offset in TRAINING_CUTOFF_OFFSETS
    )
    examples = materialize(reduce(DataFrame.union, training_sets))
    customers = _build_features_and_labels(daily_orders, cutoff, horizon_days)

    label_counts = dict(examples.groupBy("ordered_again").count().collect())
    if len(label_counts) < 2:
        smoothed_prior = (label_counts.get(True, 0) + 1) / (
            sum(label_counts.values()) + 2
        )
        return customers.drop("features").withColumn(
            "probability", F.lit(smoothed_prior)
        )

    training_data = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    # Round off floating-point noise from merging partial sums in task completion order.
    probability = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return customers.withColumn("probability", probability).drop("features")


def _find_bulk_days(daily_orders: DataFrame, cutoff: date) -> list[date]:
    history = daily_orders.filter(F.col("order_date") < cutoff)
    counts_by_date = dict(history.groupBy("order_date").sum("count").collect())
    median_count = median(counts_by_date.values() or [0])
    return [
        day
        for day, count in counts_by_date.items()
        if count > BULK_FACTOR * median_count
    ]


def _build_features_and_labels(
    daily_orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each customer's features as of `cutoff` and label whether they ordered in the horizon.

    Features are capped at the longest lookback window, so they are comparable across cutoffs. The
    true dates of bulk-imported orders are unknown, so they are spread over twice that window.
    """
    age_days = F.datediff(F.lit(cutoff), "order_date")
    order_count = F.col("count")
    is_bulk = F.col("is_bulk")
    max_lookback = max(LOOKBACK_DAYS)
    capped_age = F.when(
        age_days > 0, F.least(F.when(~is_bulk, age_days), F.lit(max_lookback))
    )

    def count_orders_within(lookback: int) -> Column:
        weight = F.when(age_days <= 0, 0).when(
            is_bulk & (age_days <= max_lookback), lookback / max_lookback / 2
        )
        return F.sum(order_count * weight.otherwise((age_days <= lookback).cast("int")))

    features = [
        *map(count_orders_within, LOOKBACK_DAYS),
        F.min(capped_age),
        F.max(capped_age),
    ]
    return (
        daily_orders.groupBy("customer_id")
        .agg(
            F.sum(F.when(age_days > 0, order_count)).alias("prior_orders"),
            F.max(F.when(age_days > 0, F.col("order_date"))).alias("last_order"),
            F.bool_or(age_days.between(1 - horizon_days, 0) & ~is_bulk).alias(
                "ordered_again"
            ),
            F.array(*map(F.log1p, features)).alias("features"),
        )
        .filter(F.isnotnull("last_order"))
    )


def segment_customers(orders: DataFrame, today: date, num_segments: int) -> DataFrame:
    """Cluster customers into `num_segments` segments by order recency, frequency and tenure.

    Many customers share a feature vector, so k-means runs on the distinct points, weighted by
    customer count. The lowest-cost run over several seeds is kept. Segment 0 ordered most recently.
    """
    customers = materialize(
        summarize_order_activity(orders.filter(F.isnotnull("order_date"))).select(
            "customer_id",
            "order_count",
            F.datediff(F.lit(today), "last_order").alias("recency_days"),
            F.datediff("last_order", "first_order").alias("active_days"),
        )
    )
    features = [F.col("recency_days"), F.log("order_count"), F.col("active_days")]
    feature_stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    standardized = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    point = F.array(*standardized)
    customer_counts = customers.groupBy(
        "order_count", "recency_days", "active_days"
    ).count()
    points, metrics = materialize_with_metrics(
        customer_counts.select(
            point.alias("point"), array_to_vector(point).alias("features"), "count"
        ),
        points=F.count("*"),
    )
    if metrics["points"] < 2:
        return customers.withColumn("segment", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=60, tol=5e-3
        ).fit(points)

    models = run_concurrently(orders.sparkSession, fit_kmeans, SEGMENT_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]
    centroids = _fill_empty_clusters(
        points, centroids, min(num_segments, metrics["points"])
    )
    return customers.withColumn(
        "segment", _nearest_centroid(point, centroids)["segment"]
    )


def _nearest_centroid(point: Column, centroids: list[Point]) -> Column:
    """Return the squared `distance` to the nearest centroid, and its index as `segment`."""
    candidates = [
        F.struct(
            sum(
                (point[axis] - value) ** 2 for axis, value in enumerate(centroid)
            ).alias("distance"),
            F.lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _fill_empty_clusters(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Return sorted centroids for `num_clusters` non-empty clusters, as k-means may produce fewer.

    While there are too few, the point farthest from its centroid among non-singleton clusters
    seeds a new cluster, and the other centroids are recomputed.
    """
    point = F.col("point")
    weight = F.col("count")
    axes = range(len(centroids[0]))
    weighted_mean = F.array(
        *(F.sum(point[axis] * weight) / F.sum(weight) for axis in axes)
    )
    while True:
        centroids = sorted(centroids)
        assignments = points.select(
            "point", "count", _nearest_centroid(point, centroids).alias("nearest")
        )
        farthest = F.when(
            F.count("*") > 1, F.max(F.struct("nearest.distance", "point"))
        )
        clusters = (
            assignments.groupBy("nearest.segment")
            .agg(weighted_mean, farthest)
            .collect()
        )
        if len(clusters) >= num_clusters:
            return sorted(centroids[segment] for segment, *_ in clusters)
        _, outlier = max(candidate for *_, candidate in clusters if candidate)
        centroids = [tuple(outlier), *(tuple(centroid) for _, centroid, _ in clusters)]

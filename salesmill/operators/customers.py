"""RFM scores, cohorts and segments for known customers. Guests share a placeholder email and are excluded."""

from datetime import date
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    first,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from salesmill.functions.dates import month_number, month_number_label
from salesmill.functions.ordering import MONEY_DECIMALS
from salesmill.functions.text import lower_unicode, strip
from salesmill.operators.totals import revenue_or_zero
from salesmill.operators.trends import filter_dated_sales
from salesmill.plans.quantiles import exact_quantiles
from salesmill.plans.scratch import materialize, materialize_measured
from salesmill.schema import GUEST_EMAIL

_RFM_COLUMNS = ("recency_days", "total_orders", "total_revenue")
_SCORE_LEVELS = 5


def customer_activity(sales: DataFrame, as_of: date) -> DataFrame:
    """Return days since last purchase, order count and revenue per known customer, using sales before ``as_of``."""
    return (
        _known_customer_purchases(sales)
        .where(col("sale_day") < as_of)
        .groupBy("customer_email")
        .agg(
            datediff(lit(as_of), F.max("sale_day")).alias("recency_days"),
            count_distinct("order_id").alias("total_orders"),
            revenue_or_zero().alias("total_revenue"),
        )
    )


def customer_rfm(sales: DataFrame, as_of: date) -> DataFrame:
    """Return :func:`customer_activity` with recency, frequency and revenue scores from 1 to 5.

    A score is 1 plus the number of full quintiles of customers who rank strictly lower. This is equivalent to counting
    the quintile thresholds the customer exceeds, so four thresholds per metric replace a global ranking.
    """
    customers = materialize(customer_activity(sales, as_of))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "revenue_score": F.round("total_revenue", MONEY_DECIMALS),
    }
    values = customers.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    quintiles = {
        f"cut_{k}": Fraction(k, _SCORE_LEVELS) for k in range(1, _SCORE_LEVELS)
    }
    thresholds = exact_quantiles(
        values.unpivot([], list(metrics), "score", "merit"),
        ["score"],
        "merit",
        **quintiles,
    )

    scores = dict.fromkeys(metrics, lit(1))
    for row in thresholds.collect():
        for name in quintiles:
            scores[row["score"]] += (metrics[row["score"]] > row[name]).cast("int")
    return customers.withColumns(scores)


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    month = col("month_number")
    cohort = col("cohort")
    monthly_activity = (
        _known_customer_purchases(sales)
        .groupBy("customer_email", month_number(col("sale_day")).alias("month_number"))
        .agg(revenue_or_zero().alias("revenue"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_email")))
    )
    cohort_activity = monthly_activity.groupBy(
        cohort, (month - cohort).alias("months_since")
    ).agg(count("*").alias("active_customers"), F.sum("revenue").alias("total_revenue"))
    cohort_size = first("active_customers").over(
        Window.partitionBy(cohort).orderBy("months_since")
    )
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        month_number_label(cohort).alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "total_revenue",
    )


def customer_email_variants(sales: DataFrame) -> DataFrame:
    """Find emails that are reported as separate customers but differ only in case or surrounding whitespace.

    Returns one row per lowercased, trimmed ``address`` with its variant count (``spellings``), the variant with the
    most line items (``main_spelling``, ties broken alphabetically), and line item and revenue totals for all
    variants and for the non-primary ones.
    """
    variants = (
        sales.where(col("customer_email") != GUEST_EMAIL)
        .groupBy("customer_email")
        .agg(count("*").alias("lines"), revenue_or_zero().alias("revenue"))
    )
    primary_variant = F.min(
        struct((-col("lines")).alias("lines"), "customer_email", "revenue")
    )
    addresses = variants.groupBy(
        lower_unicode(strip(col("customer_email"))).alias("address")
    ).agg(
        count("*").alias("spellings"),
        primary_variant["customer_email"].alias("main_spelling"),
        F.sum("lines").alias("line_items"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("lines") + primary_variant["lines"]).alias("split_lines"),
        (F.sum("revenue") - primary_variant["revenue"]).alias("split_revenue"),
    )
    return addresses.where(col("spellings") > 1)


def find_lapsed_emails(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return every ``customer_email`` variant of customers whose last dated purchase was before ``cutoff``.

    Customers are identified by ``person``, the trimmed, lowercased email. Guests and customers with no dated
    purchases are excluded. Rows are pre-aggregated by variant to avoid skew from high-volume customers.
    """
    variants = sales.groupBy("customer_email").agg(
        F.max("sale_date").alias("last_sale")
    )
    customers = variants.withColumn(
        "person", lower_unicode(strip(col("customer_email")))
    )
    customers = customers.withColumn(
        "last_sale", F.max("last_sale").over(Window.partitionBy("person"))
    )
    has_lapsed = col("last_sale") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    return customers.where(has_lapsed & (col("person") != GUEST_EMAIL)).select(
        "customer_email", "person"
    )


def customer_segments(
    sales: DataFrame, as_of: date, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return :func:`customer_activity` with a ``segment`` assigned by k-means clustering.

    Features are log-transformed, standardised recency, order count and revenue. Segments are numbered by ascending
    centroid revenue so that labels stay roughly comparable across runs.
    """
    log_features = {name: log1p(greatest(col(name), lit(0))) for name in _RFM_COLUMNS}
    customers, stats = materialize_measured(
        customer_activity(sales, as_of),
        **{f"{name}_mean": avg(feature) for name, feature in log_features.items()},
        **{f"{name}_sd": stddev_pop(feature) for name, feature in log_features.items()},
    )
    scaled_features = [
        (
            (feature - stats[f"{name}_mean"]) / stats[f"{name}_sd"]
            if stats[f"{name}_sd"]
            else lit(0.0)
        )
        for name, feature in log_features.items()
    ]
    features = customers.withColumn("point", array(*scaled_features))
    centres = sorted(
        _fit_cluster_centres(features.select("point"), segments, seed),
        key=lambda centre: centre[::-1],
    )
    return features.withColumn("segment", _nearest_centre(centres)["number"]).drop(
        "point"
    )


def _fit_cluster_centres(
    points: DataFrame, n_clusters: int, seed: int
) -> list[list[float]]:
    """Return the centres of ``n_clusters`` non-empty clusters, or all distinct points if there are at most that many.

    The model is fitted on distinct points weighted by customer count. If k-means leaves a cluster empty, its centre
    is replaced with the point farthest from its assigned centre.
    """
    weighted_points, metrics = materialize_measured(
        points.groupBy("point").count(), points=count("*")
    )
    if metrics["points"] <= n_clusters:
        return [row["point"] for row in weighted_points.collect()]
    kmeans = KMeans(k=n_clusters, seed=seed, weightCol="count", maxIter=30, tol=0.01)
    model = kmeans.fit(
        weighted_points.select(array_to_vector(col("point")).alias("features"), "count")
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        clusters = weighted_points.withColumn(
            "nearest", _nearest_centre(centres)
        ).groupBy("nearest.number")
        farthest_by_cluster = dict(
            clusters.agg(F.max(struct("nearest.distance", "point"))).collect()
        )
        centres = [centres[cluster_id] for cluster_id in farthest_by_cluster]
        if len(centres) == n_clusters:
            return centres
        centres.append(max(farthest_by_cluster.values())["point"])


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` and index (``number``) of the centre nearest to ``point``."""
    point = col("point")
    candidates = [
        struct(
            sum((point[axis] - value) ** 2 for axis, value in enumerate(centre)).alias(
                "distance"
            ),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centre in enumerate(centres or [[0.0]])
    ]
    return array_min(array(*candidates))


def _known_customer_purchases(sales: DataFrame) -> DataFrame:
    return filter_dated_sales(sales).where(col("customer_email") != GUEST_EMAIL)

"""Monthly revenue forecasting by category."""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from salesmill.functions.dates import month_number, month_number_label
from salesmill.operators.trends import filter_dated_sales
from salesmill.plans.scratch import materialize

# Line count at which an estimate and its prior get equal weight.
_SHRINKAGE_PRIOR_LINES = 1000


def forecast_category_revenue(
    sales: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month``, alongside actual and prior-year revenue.

    Every category with sales in the preceding twelve months is forecast, from earlier lines only, as

        trailing twelve-month revenue  x  the month's seasonal share  x  overall year-over-year growth.

    Seasonal shares are pooled over all complete years, and those of small categories are shrunk toward the overall
    shares. All three factors use smoothed revenue; see :func:`_smoothed_monthly_revenue`.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("horizon must be from 1 to 12 months")
    start = first_month.year * 12 + first_month.month - 1
    offset, step = col("offset"), col("step")
    dated_sales = filter_dated_sales(sales).withColumn(
        "offset", month_number(col("sale_day")) - start
    )
    monthly = _smoothed_monthly_revenue(dated_sales.where(offset < horizon))

    rows = (
        monthly.where(offset < 0)
        .groupBy(offset)
        .sum("steady", "lines")
        .toDF("offset", "steady", "lines")
        .collect()
    )
    revenues = {row["offset"]: row["steady"] for row in rows}
    years = _count_complete_years(revenues)
    growth = _median_yoy_growth(revenues, {row["offset"]: row["lines"] for row in rows})

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    in_history = offset.between(-12 * years, -1)
    same_month = in_history & (pmod(offset, lit(12)) == step)
    category_stats = (
        monthly.withColumn("step", explode(sequence(lit(0), lit(horizon - 1))))
        .groupBy("category", step)
        .agg(
            sum_where("lines", offset.between(-12, -1)).alias("recent_lines"),
            sum_where("steady", offset.between(-12, -1)).alias("level"),
            (sum_where("lines", in_history) / 12).alias("season_lines"),
            try_divide(
                sum_where("steady", same_month), sum_where("steady", in_history)
            ).alias("own_share"),
            sum_where("revenue", offset == step).alias("actual_revenue"),
            sum_where("revenue", offset == step - 12).alias("last_year_revenue"),
        )
    )
    overall_share = lit(
        [_seasonal_share(revenues, years, month) for month in range(horizon)]
    )[step]
    category_share = least(
        greatest(coalesce("own_share", overall_share), lit(0.0)), lit(1.0)
    )
    forecast = (
        col("level")
        * _shrink_estimate(category_share, col("season_lines"), overall_share)
        * growth
    )
    return category_stats.where(col("recent_lines") > 0).select(
        "category",
        month_number_label(step + start).alias("month"),
        forecast.alias("forecast_revenue"),
        "actual_revenue",
        "last_year_revenue",
    )


def _smoothed_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``revenue`` by category and month, adding smoothed revenue (``steady``) for past months.

    Line counts are far less noisy than revenue, so revenue per line in low-volume months is shrunk toward the
    category's weighted median across months, which is robust to a single mistyped quantity.
    """
    monthly = sales.groupBy("category", "offset").agg(
        F.count("*").alias("lines"),
        coalesce(F.sum("revenue"), lit(0.0)).alias("revenue"),
    )
    is_past = col("offset") < 0
    count = col("lines")
    revenue_per_line = when(is_past, col("revenue") / count)
    median_per_line = percentile(revenue_per_line, 0.5, count).over(
        Window.partitionBy("category")
    )
    return materialize(
        monthly.withColumn(
            "steady", count * _shrink_estimate(revenue_per_line, count, median_per_line)
        )
    )


def _shrink_estimate[Number: (Column, float)](
    estimate: Number, line_count: Number, prior: Number
) -> Number:
    return (estimate * line_count + prior * _SHRINKAGE_PRIOR_LINES) / (
        line_count + _SHRINKAGE_PRIOR_LINES
    )


def _count_complete_years(revenues: dict[int, float]) -> int:
    """Count the latest year plus consecutive complete years before it; partial years would skew seasonal shares."""
    years = 1
    while all(offset in revenues for offset in range(-12 * (years + 1), -12 * years)):
        years += 1
    return years


def _seasonal_share(revenues: dict[int, float], years: int, month: int) -> float:
    history = {
        offset: revenue for offset, revenue in revenues.items() if offset >= -12 * years
    }
    same_month = [
        revenue for offset, revenue in history.items() if offset % 12 == month
    ]
    return (
        _safe_ratio(sum(same_month), sum(history.values()), 1 / 12)
        if same_month
        else 1 / max(len(history), 1)
    )


def _median_yoy_growth(revenues: dict[int, float], counts: dict[int, int]) -> float:
    """Return the weighted median year-over-year ratio of monthly revenue, shrunk toward 1 for small samples.

    Each pair of months is weighted by its smaller line count, downweighting outlier dates and a partial first month.
    """
    offsets = [offset for offset in revenues if offset - 12 in revenues]
    ratios = sorted(
        (
            _safe_ratio(revenues[o], revenues[o - 12], 1.0),
            min(counts[o], counts[o - 12]),
        )
        for o in offsets
    )
    half_weight = sum(weight for _, weight in ratios) / 2
    cumulative_weights = accumulate(weight for _, weight in ratios)
    growth = next(
        (
            ratio
            for (ratio, _), weight in zip(ratios, cumulative_weights)
            if weight >= half_weight
        ),
        1.0,
    )
    return _shrink_estimate(growth, sum(counts[o] for o in offsets), 1.0)


def _safe_ratio(numerator: float, denominator: float, default: float) -> float:
    return numerator / denominator if denominator > 0 and numerator > 0 else default

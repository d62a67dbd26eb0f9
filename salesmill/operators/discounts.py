"""Discount cost and revenue impact analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize, materialize_measured

# (band name, inclusive upper bound) pairs. Discounts above the last bound are "deep".
DISCOUNT_BANDS = (("none", 0.0), ("low", 0.1), ("medium", 0.25), ("high", 0.5))

_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-4
# Approximate cap on the change in a line's log expected units per Newton step, to prevent overshooting.
_TRUSTED_CHANGE = 8
_SIGNIFICANCE_Z_SCORE = 2


def discount_band_performance(sales: DataFrame) -> DataFrame:
    """Aggregate mean quantity, gross revenue and discount cost by category and discount band.

    ``quantity_ratio`` compares a band's mean quantity with that of the category's undiscounted lines.
    """
    discount = col("discount_percent")
    gross = col("quantity") * col("unit_price")
    band = coalesce(
        *(when(discount <= upper_bound, name) for name, upper_bound in DISCOUNT_BANDS),
        lit("deep")
    )
    bands = (
        _filter_valid_discount_sales(sales)
        .groupBy("category", band.alias("band"))
        .agg(
            count("*").alias("line_items"),
            avg("quantity").alias("avg_quantity"),
            F.sum(gross).alias("gross_revenue"),
            F.sum(gross * discount).alias("discount_cost"),
        )
    )
    baseline_qty = F.max(when(col("band") == "none", col("avg_quantity"))).over(
        Window.partitionBy("category")
    )
    return bands.withColumn("quantity_ratio", col("avg_quantity") / baseline_qty)


def discount_response(sales: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit an OLS regression of log quantity on discount per category. This measures association, not causation."""
    discount = col("discount_percent")
    quantity = col("quantity")
    log_quantity = log(quantity)
    moments = (
        sales.where((quantity > 0) & (discount < 1))
        .groupBy("category")
        .agg(
            count("*").alias("line_items"),
            (
                (F.min(discount) < F.max(discount))
                & (F.min(quantity) < F.max(quantity))
            ).alias("varies"),
            avg(discount).alias("mean_x"),
            avg(log_quantity).alias("mean_y"),
            var_pop(discount).alias("var_x"),
            var_pop(log_quantity).alias("var_y"),
            covar_pop(discount, log_quantity).alias("cov"),
        )
    )
    line_count, var_x, var_y, cov = map(col, ("line_items", "var_x", "var_y", "cov"))
    slope = try_divide(cov, var_x)
    residual_variance = greatest(var_y - slope * cov, lit(0.0))
    return moments.where((line_count >= min_lines) & col("varies")).select(
        "category",
        line_count,
        slope.alias("slope"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        try_divide(cov, sqrt(var_x * var_y)).alias("correlation"),
        sqrt(try_divide(residual_variance, (line_count - 2) * var_x)).alias(
            "slope_error"
        ),
    )


def discount_uplift(sales: DataFrame) -> DataFrame:
    """Estimate the revenue uplift from discounts and the revenue-maximizing discount for each category.

    The model is a Poisson regression of a line's quantity on its discount with a fixed effect for each product and
    month. Only lines of the same product in the same month are compared, controlling for seasonality and product mix.
    A discount d then multiplies units by exp(response * d).

    - ``response``, ``response_error``: the coefficient and its standard error, which widens under overdispersion
      (e.g. from mistyped quantities). Null if discounts never vary within a product and month.
    - ``revenue_without_discounts``: counterfactual revenue for the same lines at list price.
    - ``revenue_uplift``: actual minus counterfactual revenue. Negative when discounts cost more than they generated.
    - ``suggested_discount``: the d that maximizes (1 - d) * exp(response * d), capped at the largest observed discount.
      It uses the lower confidence bound of the response, so weak evidence yields no discount.

    The estimate covers units per line. Order data alone cannot show whether discounts increase the number of orders.
    """
    valid_sales = _filter_valid_discount_sales(sales).where(col("discount_percent") < 1)
    discount = col("discount_percent")
    quantity = col("quantity").cast("double")
    level_stats = valid_sales.groupBy(
        "category", "product_name", "month", discount.alias("discount")
    ).agg(
        count("*").alias("lines"),
        F.sum(quantity).alias("units"),
        F.sum(quantity * quantity).alias("squares"),
        F.sum(quantity * col("unit_price")).alias("gross"),
    )
    level_stats = materialize(level_stats.withColumn("key", xxhash64("category")))

    current = level_stats.withColumn("response", lit(0.0))
    for _ in range(_NEWTON_STEPS):
        fits, metrics = materialize_measured(
            _newton_step(current), change=F.max(F.abs("step"))
        )
        if not (metrics["change"] or 0) > _CONVERGENCE_TOLERANCE:
            break
        step = coalesce(
            col("step") / (1 + F.abs("step") * col("spread") / _TRUSTED_CHANGE),
            lit(0.0),
        )
        current = Lookup(
            fits.select("key", (col("response") + step).alias("response")), "key"
        ).join(level_stats)

    is_fitted = col("step").isNotNull()
    response = col("response") + col("step")
    ci_lower = response - _SIGNIFICANCE_Z_SCORE * col("error")
    return fits.select(
        "category",
        "line_items",
        "avg_discount",
        response.alias("response"),
        col("error").alias("response_error"),
        "actual_revenue",
        when(is_fitted, col("list_revenue")).alias("revenue_without_discounts"),
        when(is_fitted, col("actual_revenue") - col("list_revenue")).alias(
            "revenue_uplift"
        ),
        when(ci_lower > 1, least(1 - 1 / ci_lower, col("deepest")))
        .otherwise(0.0)
        .alias("suggested_discount"),
    )


def _newton_step(level_stats: DataFrame) -> DataFrame:
    """Compute each category's Newton ``step`` and fit statistics at its current ``response``."""
    window = Window.partitionBy("category", "product_name", "month")
    discount, line_count, units, response = map(
        col, ("discount", "lines", "units", "response")
    )
    min_discount = F.min(discount).over(window)
    max_discount = F.max(discount).over(window)
    # Shift discounts so that the exponent is never positive, which prevents overflow.
    factor = exp(
        response * (discount - when(response > 0, max_discount).otherwise(min_discount))
    )
    weighted = level_stats.withColumns(
        {"weight": line_count * factor, "spread": max_discount - min_discount}
    )
    weight = col("weight")
    total_weight = F.sum("weight").over(window)
    centred = discount - F.sum(weight * discount).over(window) / total_weight
    fitted = weighted.withColumns(
        {
            "expected": F.sum(units).over(window) * weight / total_weight,
            "centred": when(col("spread") > 0, centred),
        }
    )

    expected = col("expected")
    centred = col("centred")
    squared_errors = col("squares") - (2 * units - expected) * expected / line_count
    fisher_information = F.sum(expected * centred * centred)
    score_variance = greatest(
        F.sum(squared_errors * centred * centred), fisher_information
    )
    return fitted.groupBy("category", "key", "response").agg(
        F.sum(line_count).alias("line_items"),
        (F.sum(line_count * discount) / F.sum(line_count)).alias("avg_discount"),
        F.sum(col("gross") * (1 - discount)).alias("actual_revenue"),
        F.sum(col("gross") * exp(-response * discount)).alias("list_revenue"),
        F.max(discount).alias("deepest"),
        F.max("spread").alias("spread"),
        try_divide(F.sum((units - expected) * centred), fisher_information).alias(
            "step"
        ),
        try_divide(sqrt(score_variance), fisher_information).alias("error"),
    )


def _filter_valid_discount_sales(sales: DataFrame) -> DataFrame:
    """Keep lines with a non-null discount, excluding returns and zero quantities or prices, which would add bias."""
    return sales.where(
        col("discount_percent").isNotNull()
        & (col("quantity") > 0)
        & (col("unit_price") > 0)
    )

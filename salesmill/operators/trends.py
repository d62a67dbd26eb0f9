"""Revenue trends and breakdowns by month, region and category.

Sales are aggregated by day or month before windowing, so each window partition has at most one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from salesmill.functions.dates import month_number, month_number_label
from salesmill.operators.totals import (
    avg_discount,
    measure_aggregates,
    revenue_or_zero,
    subtotals,
)

# Revenue ratios aren't meaningful when the denominator is below one cent.
MIN_DIVISOR = 0.01

_CUBE_DIMENSIONS = ("month", "region", "category")


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with a non-null sale date and add the calendar date as ``sale_day``."""
    return sales.where(col("sale_date").isNotNull()).withColumn(
        "sale_day", col("sale_date").cast("date")
    )


def revenue_ratio(revenue: Column, denominator: Column) -> Column:
    return when(denominator >= MIN_DIVISOR, revenue / denominator)


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios and year-to-date revenue per region.

    Months without sales have no row. Comparisons against them are null rather than falling back to an earlier month.
    """
    month_index = col("month_number")
    by_month = filter_dated_sales(sales).groupBy(
        "region", month_number(col("sale_day")).alias("month_number")
    )
    region_window = Window.partitionBy("region").orderBy(month_index)
    ytd_window = Window.partitionBy("region", floor(month_index / 12)).orderBy(
        month_index
    )
    revenue = col("total_revenue")
    return (
        by_month.agg(revenue_or_zero().alias("total_revenue"))
        .select(
            "region",
            month_number_label(month_index).alias("month"),
            revenue,
            F.sum(revenue)
            .over(region_window.rangeBetween(-1, -1))
            .alias("previous_month_revenue"),
            F.sum(revenue)
            .over(region_window.rangeBetween(-12, -12))
            .alias("previous_year_revenue"),
            F.sum(revenue).over(ytd_window).alias("year_to_date"),
        )
        .select(
            "region",
            "month",
            revenue,
            "previous_month_revenue",
            "previous_year_revenue",
            revenue_ratio(revenue, col("previous_month_revenue")).alias("month_ratio"),
            revenue_ratio(revenue, col("previous_year_revenue")).alias("year_ratio"),
            "year_to_date",
        )
    )


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per category with trailing 7-day and 28-day averages. Days without sales count as 0."""
    by_day = filter_dated_sales(sales).groupBy("category", "sale_day")
    window = Window.partitionBy("category").orderBy(unix_date("sale_day"))
    moving_averages = {
        f"avg_{n}_days": F.sum("total_revenue").over(window.rangeBetween(1 - n, 0)) / n
        for n in (7, 28)
    }
    totals = by_day.agg(
        revenue_or_zero().alias("total_revenue"), F.sum("quantity").alias("total_units")
    )
    return totals.withColumns(moving_averages)


def daily_revenue_spikes(
    sales: DataFrame,
    as_of: date,
    baseline_days: int = 28,
    min_active_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Find days up to ``as_of`` where the absolute rolling z-score of a region's revenue exceeds ``threshold``.

    Days without sales count as 0, both in baselines and as candidates, so outages are detected too. Each day with
    sales is exploded to the later days whose baseline includes it, which avoids a date spine spanning outlier dates.
    """
    by_day = (
        filter_dated_sales(sales)
        .where(col("sale_day") <= as_of)
        .groupBy("region", "sale_day")
    )
    exploded = by_day.agg(revenue_or_zero().alias("revenue")).withColumn(
        "lag", explode(sequence(lit(0), lit(baseline_days)))
    )
    baseline_revenue = when(col("lag") > 0, col("revenue"))
    daily_stats = exploded.groupBy(
        "region", date_add("sale_day", "lag").alias("sale_day")
    ).agg(
        coalesce(F.sum(when(col("lag") == 0, col("revenue"))), lit(0.0)).alias(
            "total_revenue"
        ),
        count(baseline_revenue).alias("active"),
        avg(baseline_revenue).alias("active_mean"),
        var_pop(baseline_revenue).alias("active_variance"),
    )

    active_days = col("active")
    active_mean = col("active_mean")
    inactive_share = 1 - active_days / baseline_days
    sum_of_squares = active_days * (
        col("active_variance") + inactive_share * active_mean * active_mean
    )
    z_score = try_divide(
        col("total_revenue") - col("baseline_mean"), col("baseline_sd")
    )
    return (
        daily_stats.where((col("sale_day") <= as_of) & (active_days >= min_active_days))
        .select(
            "region",
            "sale_day",
            "total_revenue",
            (active_days * active_mean / baseline_days).alias("baseline_mean"),
            sqrt(sum_of_squares / (baseline_days - 1)).alias("baseline_sd"),
        )
        .withColumn("z_score", z_score)
        .where((col("baseline_sd") >= MIN_DIVISOR) & (F.abs("z_score") > threshold))
    )


def revenue_bridge(sales: DataFrame, year: int) -> DataFrame:
    """Decompose each category's revenue change from the prior year to ``year`` into additive effects.

    For products sold in both years, ``volume_effect`` measures the change in units at the prior net price,
    ``price_effect`` the change in list price at the prior discount, and ``discount_effect`` the change in discount.
    ``range_effect`` is the change from products sold in only one of the years, and ``returns_effect`` the change
    from line items with a negative quantity or price.
    """
    revenue = col("revenue")
    gross = col("quantity") * col("unit_price")
    is_sale = (col("quantity") > 0) & (col("unit_price") > 0)
    measures = {"units": col("quantity"), "gross": gross, "net": revenue}
    periods = {"old": F.year("sale_day") == year - 1, "new": F.year("sale_day") == year}
    line_items = filter_dated_sales(sales).where(
        revenue.isNotNull() & (periods["old"] | periods["new"])
    )
    product_totals = line_items.groupBy("category", "product_name").agg(
        *(
            F.sum(when(in_period & is_sale, measure).otherwise(0)).alias(
                f"{period}_{name}"
            )
            for period, in_period in periods.items()
            for name, measure in measures.items()
        ),
        *(
            F.sum(when(in_period, revenue).otherwise(0)).alias(f"{period}_all")
            for period, in_period in periods.items()
        ),
    )

    old_units, old_gross, old_net, old_total = (
        col(f"old_{name}") for name in (*measures, "all")
    )
    new_units, new_gross, new_net, new_total = (
        col(f"new_{name}") for name in (*measures, "all")
    )
    sold_in_both_years = (old_units > 0) & (new_units > 0)
    net_at_old_prices = try_divide(old_net * new_units, old_units)
    net_at_old_discounts = try_divide(old_net * new_gross, old_gross)
    effects = {
        "previous_revenue": old_total,
        "volume_effect": when(sold_in_both_years, net_at_old_prices - old_net),
        "price_effect": when(
            sold_in_both_years, net_at_old_discounts - net_at_old_prices
        ),
        "discount_effect": when(sold_in_both_years, new_net - net_at_old_discounts),
        "range_effect": when(~sold_in_both_years, new_net - old_net),
        "returns_effect": (new_total - new_net) - (old_total - old_net),
        "total_revenue": new_total,
    }
    return product_totals.groupBy("category").agg(
        *(
            coalesce(F.sum(effect), lit(0.0)).alias(name)
            for name, effect in effects.items()
        )
    )


def returns_summary(sales: DataFrame) -> DataFrame:
    """Aggregate units sold, units returned and refunds by month and category; standard reports show only net totals.

    A row with a negative quantity is a return. ``return_rate`` is units returned / units sold, null if none were sold.
    """
    quantity = col("quantity")
    is_return = quantity < 0
    totals = sales.groupBy("month", "category").agg(
        F.sum(greatest(quantity, lit(0))).alias("units_sold"),
        F.sum(-least(quantity, lit(0))).alias("units_returned"),
        count_if(is_return).alias("return_lines"),
        coalesce(F.sum(when(is_return, -col("revenue"))), lit(0.0)).alias("refunded"),
    )
    return totals.withColumn("return_rate", try_divide("units_returned", "units_sold"))


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate line items, orders, units, revenue and average discount over a cube of month, region and category.

    A plain ``cube`` with a distinct count would shuffle every order eight times. Instead, sales are pre-aggregated
    by order and all three dimensions, and each order's first row in every rollup group is flagged. Counting the
    flags gives the distinct order count as an additive measure.
    """
    order_subtotals = subtotals(sales, "order_id", *_CUBE_DIMENSIONS)
    first_row_flags = {}
    for rotation in range(len(_CUBE_DIMENSIONS)):
        dimensions = _CUBE_DIMENSIONS[rotation:] + _CUBE_DIMENSIONS[:rotation]
        order_window = Window.partitionBy("order_id").orderBy(*dimensions)
        is_first = row_number().over(order_window) == 1
        first_row_flags.setdefault(_rollup_grouping_id(()), is_first)
        for depth, name in enumerate(dimensions, 1):
            is_first = is_first | ~col(name).eqNullSafe(lag(name).over(order_window))
            first_row_flags.setdefault(
                _rollup_grouping_id(dimensions[:depth]), is_first
            )

    flagged = order_subtotals.withColumns(
        {
            f"first_{gid}": flag & isnotnull("order_id")
            for gid, flag in first_row_flags.items()
        }
    )
    base_totals = flagged.groupBy(*_CUBE_DIMENSIONS).agg(
        *measure_aggregates(flagged),
        *(count_if(f"first_{gid}").alias(f"orders_{gid}") for gid in first_row_flags),
    )
    order_count = array(*(F.sum(f"orders_{gid}") for gid in sorted(first_row_flags)))[
        grouping_id().cast("int")
    ]
    cube = base_totals.cube(*_CUBE_DIMENSIONS).agg(
        order_count.alias("total_orders"), *measure_aggregates(base_totals)
    )
    return cube.select(
        *_CUBE_DIMENSIONS,
        "line_items",
        "total_orders",
        "total_qty",
        "total_revenue",
        avg_discount(),
    )


def _rollup_grouping_id(grouping_set: tuple[str, ...]) -> int:
    """Return the ``grouping_id`` of the rollup grouped by the dimensions in ``grouping_set``."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(_CUBE_DIMENSIONS))
        if name not in grouping_set
    )

"""Parse and standardise raw order lines. Shared by the batch and streaming pipelines."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from salesmill.functions.dates import month_label, parse_sale_date
from salesmill.functions.numbers import (
    clean_quantity,
    clean_unit_price,
    clip_discount,
    is_valid_discount,
    line_revenue,
    parse_number,
)
from salesmill.functions.text import normalize_name, null_if_missing, standardize_region
from salesmill.plans.barrier import with_column_barrier
from salesmill.schema import (
    GUEST_EMAIL,
    LEGACY_MISSING_MONTH,
    LEGACY_MISSING_TEXT,
    UNKNOWN,
)


class DiscountPolicy(StrEnum):
    """Policy for handling rows whose discount is not a number between 0 and 1.

    ``strict`` (used by batch loads) drops them. ``lenient`` (used by streaming) drops only rows with an out-of-range
    number. ``clip`` keeps every row and clamps out-of-range values to 0 or 1. Rows kept with a null discount have
    null revenue.
    """

    STRICT = "strict"
    LENIENT = "lenient"
    CLIP = "clip"

    def keeps(self, discount: Column) -> Column:
        """Return a non-null predicate that is true if a row with this parsed discount should be kept."""
        if self is DiscountPolicy.CLIP:
            return lit(True)
        return coalesce(
            is_valid_discount(discount), lit(self is DiscountPolicy.LENIENT)
        )

    def applied(self, discount: Column) -> Column:
        """Return the discount to store for a retained row."""
        return clip_discount(discount) if self is DiscountPolicy.CLIP else discount


def clean_sales(
    raw: DataFrame,
    policy: DiscountPolicy | str = DiscountPolicy.STRICT,
    legacy_labels: bool = False,
) -> DataFrame:
    """Clean each row's fields, apply the discount policy, and append ``month`` and ``revenue``.

    Rows are cleaned independently, so there is no shuffle or deduplication. Input columns may be strings or already
    typed, ``order_id`` is optional, and other columns pass through.

    ``legacy_labels`` reproduces early loads: a missing name, category or region is treated as the string ``nan``
    (which maps the region to ``north``), and rows without a date get the month ``NaT``.
    """
    policy = DiscountPolicy(policy)
    discount = col("discount_percent")
    valid_rows = repair_fields(raw, legacy_labels).where(policy.keeps(discount))
    return valid_rows.withColumn(
        "discount_percent", policy.applied(discount)
    ).withColumn("revenue", line_revenue(col("quantity"), col("unit_price"), discount))


def repair_fields(raw: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Clean every row's fields and add ``month``. The discount is parsed but not validated."""

    def parse_label(name: str) -> Column:
        value = null_if_missing(_string_column(name))
        return coalesce(value, lit(LEGACY_MISSING_TEXT)) if legacy_labels else value

    is_temporal = isinstance(
        raw.schema["sale_date"].dataType, (DateType, TimestampType, TimestampNTZType)
    )
    parsed_cols = {
        "product_name": normalize_name(parse_label("product_name")),
        "category": normalize_name(parse_label("category")),
        "quantity": parse_number(_string_column("quantity")),
        "unit_price": clean_unit_price(parse_number(_string_column("unit_price"))),
        "region": standardize_region(parse_label("region")),
        "sale_date": (
            col("sale_date").cast("timestamp_ntz")
            if is_temporal
            else parse_sale_date(_string_column("sale_date"))
        ),
        "customer_email": coalesce(
            null_if_missing(_string_column("customer_email")), lit(GUEST_EMAIL)
        ),
    }
    if "order_id" in raw.columns:
        parsed_cols["order_id"] = null_if_missing(_string_column("order_id"))
    derived_cols = {
        "quantity": clean_quantity(col("quantity")),
        "month": month_label(
            col("sale_date"), LEGACY_MISSING_MONTH if legacy_labels else UNKNOWN
        ),
    }
    with_discount = with_column_barrier(
        raw, "discount_percent", parse_number(_string_column("discount_percent"))
    )
    return with_discount.withColumns(parsed_cols).withColumns(derived_cols)


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows rejected by the strict policy, unmodified, with a ``reason`` so they can be corrected."""
    raw_discount = _string_column("discount_percent")
    discount = col("_discount")
    reason = (
        when(null_if_missing(raw_discount).isNull(), "missing")
        .when(discount.isNull(), "not_a_number")
        .when(discount < 0, "below_zero")
        .otherwise("above_one")
    )
    parsed = with_column_barrier(raw, "_discount", parse_number(raw_discount))
    return (
        parsed.where(~DiscountPolicy.STRICT.keeps(discount))
        .withColumn("reason", reason)
        .drop("_discount")
    )


def _string_column(name: str) -> Column:
    return col(name).cast("string")

"""Column expressions for quantities, prices, discounts and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

# ASCII digits with an optional sign, decimal point and exponent. A plain cast also accepts "4d", "0x1p3" and "NaN".
NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

_BIGINT_LIMIT = float(2**63)


def parse_number(text: Column) -> Column:
    """Parse text as a finite double, or return null if it is invalid."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def clean_quantity(number: Column) -> Column:
    """Truncate a quantity toward zero. Negatives are kept; nulls and values outside the bigint range become 0."""
    return when(
        (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT), number.try_cast("bigint")
    ).otherwise(0)


def clean_unit_price(unit_price: Column) -> Column:
    """Replace a null price with 0. Negative prices are kept."""
    return coalesce(unit_price, lit(0.0))


def is_valid_discount(discount: Column) -> Column:
    """Return whether the discount is in the range [0, 1], or null for null input."""
    return discount.between(0.0, 1.0)


def clip_discount(discount: Column) -> Column:
    """Clip the discount to the range [0, 1], preserving nulls."""
    return when(discount < 0, 0.0).when(discount > 1, 1.0).otherwise(discount)


def percentage_as_fraction(text: Column) -> Column:
    """Convert a discount entered as ``12.5%`` or as an integer from 3 to 100 to a fraction; otherwise return null.

    Without a percent sign, values such as 2 or 1.5 could equally be mistyped fractions, so they are not converted.
    """
    percent = parse_number(regexp_extract(text, r"(?s)\A(.*)%\z", 1))
    number = parse_number(text)
    return (
        when(percent.between(0, 100), percent).when(
            number.between(3, 100) & (number % 1 == 0), number
        )
        / 100
    )


def line_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Compute a line item's unrounded revenue after discount. Returns null if the discount is null."""
    return quantity * unit_price * (1 - discount)

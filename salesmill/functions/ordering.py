"""Sort keys for rankings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

# Floating-point sums vary slightly with the order of addition. Values that are equal when rounded to this many
# decimals are treated as ties, so that rankings don't depend on partitioning.
MONEY_DECIMALS = 6
FRACTION_DECIMALS = 9


def descending_sort_keys(
    measure: str, *tie_breakers: str, decimals: int = MONEY_DECIMALS
) -> list[Column]:
    """Build sort keys: rounded ``measure`` descending, then ``tie_breakers`` ascending, all with nulls last."""
    return [
        F.round(measure, decimals).desc_nulls_last(),
        *(asc_nulls_last(name) for name in tie_breakers),
    ]

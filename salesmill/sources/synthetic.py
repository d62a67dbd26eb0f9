"""Deterministic generator of dirty raw sales data for load tests."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, date_sub, get, lit, pmod, xxhash64

# Categorical values to sample from.
PRODUCT_NAMES = ("Laptop", "Phone", "Headphones", "Camera", "Shoes", "Watch")
CATEGORIES = ("electronics", "fashion", "home appliance")
REGION_NAMES = ("North", "South", "East", "West")

# Components of the synthetic email addresses. The domains are reserved for examples.
_GIVEN_NAMES = (
    "amara",
    "bao",
    "chen",
    "devi",
    "farid",
    "hana",
    "ishan",
    "lin",
    "mei",
    "nur",
    "ravi",
    "sita",
)
_DOMAINS = ("example.com", "example.net", "example.org")

_ROWS_PER_TASK = 1_000_000


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    as_of: date,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``num_rows`` raw rows with duplicate order IDs, negative quantities, discounts above 1 and many nulls.

    Dates fall within the two years up to ``as_of``. Each random value is a hash of the seed, a salt and the row
    number, so the output is independent of partitioning and task retries.
    """

    def rand_int(salt: str, low: int, high: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "id"), lit(high - low + 1)) + low

    def choose(salt: str, *choices: Column | str | None) -> Column:
        values = array(*(lit(choice).cast("string") for choice in choices))
        return get(values, rand_int(salt, 0, len(choices) - 1).cast("int"))

    def rand_decimal(salt: str, low: int, high: int) -> Column:
        return (rand_int(salt, low, high) / 100).cast("decimal(6,2)")

    start_date = as_of.replace(
        year=as_of.year - 2, day=min(as_of.day, 28) if as_of.month == 2 else as_of.day
    )
    sale_date = date_sub(
        lit(as_of), rand_int("day", 0, (as_of - start_date).days - 1).cast("int")
    )
    mailbox = concat(
        choose("given name", *_GIVEN_NAMES), rand_int("mailbox", 1, max(num_rows, 1))
    )
    columns = {
        "order_id": concat(lit("ORD"), rand_int("order", 1, max(num_rows // 2, 1))),
        "product_name": choose("product", *PRODUCT_NAMES),
        "category": choose("category", *CATEGORIES),
        "quantity": choose(
            "quantity",
            rand_int("usual units", 0, 10),
            rand_int("odd units", -5, 15),
            None,
        ),
        "unit_price": choose("price", rand_decimal("cents", 1_000, 100_000), None),
        "discount_percent": choose(
            "discount",
            rand_decimal("valid", 0, 100),
            rand_decimal("too high", 110, 200),
            None,
        ),
        "region": choose("region", *REGION_NAMES),
        "sale_date": choose("date", sale_date, None),
        "customer_email": choose(
            "email", concat(mailbox, lit("@"), choose("domain", *_DOMAINS)), None
        ),
    }
    num_tasks = partitions or max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(0, num_rows, 1, num_tasks).select(
        *(value.alias(name) for name, value in columns.items())
    )

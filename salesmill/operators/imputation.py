"""Impute missing categories and prices from product names.

Both models use name tokens as well as the full name, so they also handle misspelt and unseen products.
Lines dated on or after ``learn_before`` are held out from training and can be used for evaluation.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from salesmill.functions.text import is_fallback_name
from salesmill.plans.lookup import Lookup
from salesmill.plans.quantiles import exact_quantiles
from salesmill.plans.scratch import materialize

# Smoothing pseudocount for token statistics, so that a single noisy line cannot determine a prediction.
_DOUBT = 2.0
# Minimum line count for a name's own history to take precedence over its tokens.
_MIN_SUPPORT_LINES = 3


def fill_missing_category(sales: DataFrame, learn_before: date) -> DataFrame:
    """Return the unlabelled line count and ``predicted_category`` for each non-placeholder product name.

    A name with enough support gets its most frequent category. Otherwise the name and each of its tokens vote for
    their most frequent category, weighted by confidence. If neither the name nor its tokens appear in the training
    data, the prediction falls back to the most frequent category overall.
    """
    is_unlabelled = is_fallback_name(col("category"))
    named_sales = sales.where(~is_fallback_name(col("product_name")))
    pairs = materialize(
        named_sales.groupBy("product_name", "category").agg(
            count_if(is_unlabelled).alias("missing_rows"),
            count_if(~is_unlabelled & _is_training_row(learn_before)).alias("lines"),
        )
    )
    training = pairs.where(col("lines") > 0)
    names = pairs.groupBy("product_name").agg(
        F.sum("missing_rows").alias("missing_rows"),
        *_top_category_aggregates(col("lines") > 0)
    )

    token_counts = (
        training.select("*", _explode_name_tokens())
        .groupBy("word", "category")
        .agg(F.sum("lines").alias("lines"))
    )
    token_lookup = Lookup(
        token_counts.groupBy("word").agg(*_top_category_aggregates()), "word"
    )
    evidence = token_lookup.join(
        names.select("product_name", _explode_name_tokens())
    ).drop("word")
    evidence = evidence.unionByName(
        names.where(col("leading_lines") > 0).drop("missing_rows")
    )
    confidence = col("leading_lines") / (col("all_lines") + _DOUBT)
    votes = evidence.groupBy("product_name", "leading").agg(
        F.sum(-confidence * log1p(-confidence)).alias("votes")
    )
    top_voted = votes.groupBy("product_name").agg(
        min_by("leading", struct(-F.round("votes", 9), "leading")).alias("voted")
    )

    overall = (
        training.groupBy("category")
        .agg(F.sum("lines").alias("lines"))
        .agg(*_top_category_aggregates())
        .first()
    )
    name_category = when(col("leading_lines") >= _MIN_SUPPORT_LINES, col("leading"))
    predicted = coalesce(
        name_category, "voted", lit(overall["leading"]).cast("string")
    ).alias("predicted_category")
    return names.join(top_voted, "product_name", "left").select(
        "product_name", "missing_rows", predicted
    )


def _top_category_aggregates(is_eligible: Column | None = None) -> list[Column]:
    """Build aggregates over ``category`` and ``lines``: the top category, its line count, and the total line count."""
    sort_key = struct(-col("lines"), "category")
    return [
        min_by(
            "category", sort_key if is_eligible is None else when(is_eligible, sort_key)
        ).alias("leading"),
        F.max("lines").alias("leading_lines"),
        F.sum("lines").alias("all_lines"),
    ]


def fill_missing_price(sales: DataFrame, learn_before: date) -> DataFrame:
    """Return zero-price line and unit counts and an ``estimated_price`` for each product name and category.

    The estimate is the name's median price. For a rare or unseen name, it is the geometric mean price of the token
    with the lowest price variance, which is usually the model name. Failing that, it falls back to the geometric mean
    price of the category, then of all lines.
    """
    price = col("unit_price")
    is_train = (price > 0) & _is_training_row(learn_before)
    has_name = ~is_fallback_name(col("product_name"))
    pairs = materialize(
        sales.groupBy("product_name", "category").agg(
            count_if(price == 0).alias("unpriced_rows"),
            F.sum(when(price == 0, col("quantity")).otherwise(0)).alias(
                "unpriced_units"
            ),
            count_if(is_train).alias("lines"),
            avg(when(is_train, log(price))).alias("log_price"),
        )
    )
    medians = exact_quantiles(
        sales.where(is_train & has_name),
        ["product_name"],
        "unit_price",
        own_price=Fraction(1, 2),
    )
    names = materialize(
        pairs.where(has_name)
        .select("product_name")
        .distinct()
        .join(medians, "product_name", "left")
    )

    count = col("lines")
    log_price = col("log_price")
    mean_log = F.sum(count * log_price) / F.sum(count)
    variance = F.sum(count * log_price * log_price) / F.sum(count) - mean_log * mean_log
    tokens = names.dropna().select(
        col("value_count").alias("lines"),
        log("own_price").alias("log_price"),
        _explode_name_tokens(),
    )
    stats = tokens.groupBy("word").agg(
        exp(mean_log).alias("price"), (variance + _DOUBT / F.sum(count)).alias("doubt")
    )
    by_token = (
        Lookup(stats, "word")
        .join(names.select("product_name", _explode_name_tokens()))
        .groupBy("product_name")
        .agg(min_by("price", struct(F.round("doubt", 9), "word")).alias("word_price"))
    )
    supported_median = when(col("value_count") >= _MIN_SUPPORT_LINES, col("own_price"))
    by_name = names.join(by_token, "product_name", "left").select(
        "product_name",
        coalesce(supported_median, "word_price", "own_price").alias("name_price"),
    )

    training = pairs.where(count > 0)
    by_category = training.groupBy("category").agg(
        exp(mean_log).alias("category_price")
    )
    overall_price = lit(training.agg(exp(mean_log)).first()[0]).cast("double")
    priced = Lookup(by_category, "category").join(
        Lookup(by_name, "product_name").join(pairs, "left"), "left"
    )
    estimate = coalesce("name_price", "category_price", overall_price).alias(
        "estimated_price"
    )
    return priced.select(
        "product_name", "category", "unpriced_rows", "unpriced_units", estimate
    )


def _is_training_row(learn_before: date) -> Column:
    return coalesce(col("sale_date").cast("date") < learn_before, lit(True))


def _explode_name_tokens() -> Column:
    return explode(
        array_distinct(regexp_extract_all("product_name", lit(r"(?U)\S+"), 0))
    ).alias("word")

"""Market basket analysis: find products that are frequently bought together.

Orders of all sizes are counted, but large orders are spread across tasks to avoid skew. Orders with up to
``basket_limit`` products are paired in the task that aggregates them. Larger orders are pruned from pair generation
wherever that can't lose a result, and their remaining items are split into tiles.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from salesmill.functions.text import is_fallback_name
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize
from salesmill.plans.session import shuffle_partitions

_PAIR_COLUMNS = ["product_a", "product_b"]


def product_pairs(
    sales: DataFrame, min_orders: int = 3, basket_limit: int = 50, tile: int = 500
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    Uses prefix filtering: a qualifying pair must share an order outside the ``min_orders - 1`` largest orders of
    both products. Each product's largest orders are therefore deferred and only checked for candidate pairs found
    in other orders. This avoids enumerating every pair of a single very large order.
    """
    if min_orders < 2:
        raise ValueError(
            "min_orders must be at least 2; with 1, every pair of every order would be listed"
        )
    purchases = sales.where(
        isnotnull("order_id")
        & (col("quantity") > 0)
        & ~is_fallback_name(col("product_name"))
    )
    items = materialize(purchases.select("order_id", "product_name").distinct())

    order_stats = Observation()
    sizes = (
        items.groupBy("order_id")
        .agg(count("*").alias("size"))
        .observe(order_stats, count("*").alias("count"))
    )
    large_orders = Lookup(sizes.where(col("size") > basket_limit), "order_id")
    large_order_items = large_orders.join(items).withColumn(
        "order", struct("size", "order_id")
    )
    products = Lookup(
        _frequent_products(items, large_order_items, min_orders), "product_name"
    )

    small_order_pairs = _generate_small_order_pairs(
        products.join(large_orders.join(items, "left_anti"), "left_semi")
    )
    tiled_pairs = _generate_tiled_pairs(
        products.join(large_order_items).where(col("order") < array_min("set_aside")),
        tile,
    )
    candidates = (
        small_order_pairs.union(tiled_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("pair_orders"))
    )
    for side in "ab":
        candidates = products.join(
            candidates.withColumn("product_name", col(f"product_{side}"))
        ).drop("product_name")
        candidates = candidates.withColumnsRenamed(
            {"orders": f"orders_{side}", "set_aside": f"set_aside_{side}"}
        )

    pairs = _add_deferred_orders(candidates, large_order_items, min_orders).where(
        col("pair_orders") >= min_orders
    )
    expected_orders = (
        col("orders_a").cast("double")
        * col("orders_b")
        / max(order_stats.get["count"], 1)
    )
    return pairs.withColumn("lift", col("pair_orders") / expected_orders)


def _frequent_products(
    items: DataFrame, large_order_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return products found in at least ``min_orders`` orders, with any deferred large orders in ``set_aside``."""
    rank = row_number().over(Window.partitionBy("product_name").orderBy(desc("order")))
    largest_orders = large_order_items.withColumn("rank", rank).where(
        col("rank") < min_orders
    )
    deferred_orders = largest_orders.groupBy("product_name").agg(
        collect_list("order").alias("set_aside")
    )
    order_counts = items.groupBy("product_name").agg(count("*").alias("orders"))
    return order_counts.where(col("orders") >= min_orders).join(
        deferred_orders, "product_name", "left"
    )


def _generate_small_order_pairs(items: DataFrame) -> DataFrame:
    baskets = (
        items.repartition("order_id")
        .groupBy("order_id")
        .agg(collect_list("product_name").alias("basket"))
    )
    exploded = baskets.where(size("basket") > 1).select(
        "basket", explode("basket").alias("product_a")
    )
    return exploded.select("product_a", explode("basket").alias("product_b")).where(
        "product_a < product_b"
    )


def _generate_tiled_pairs(items: DataFrame, tile: int) -> DataFrame:
    """Generate each order's pairs with a tiled self-join, with about ``tile`` products per side of each join key."""
    n_tiles = ceil(col("size") / tile)
    replicated = items.select(
        "order_id",
        "product_name",
        pmod(xxhash64("product_name"), n_tiles).alias("own_tile"),
        explode(sequence(lit(0).cast("bigint"), n_tiles - 1)).alias("other_tile"),
    )
    join_keys = ["order_id", "tile_a", "tile_b"]
    n_partitions = shuffle_partitions(items.sparkSession)
    left = replicated.toDF("order_id", "product_a", "tile_a", "tile_b").repartition(
        n_partitions, *join_keys
    )
    right = replicated.toDF("order_id", "product_b", "tile_b", "tile_a").repartition(
        n_partitions, *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .where("product_a < product_b")
        .select(*_PAIR_COLUMNS)
    )


def _add_deferred_orders(
    candidates: DataFrame, large_order_items: DataFrame, min_orders: int
) -> DataFrame:
    """Add deferred orders that contain both products to each candidate pair's order count.

    Pair generation covered every order below both products' smallest deferred order. The rest were all deferred by
    the product with the lower bound, and are counted if they also contain the other product.
    """
    bound_a = array_min("set_aside_a")
    bound_b = array_min("set_aside_b")
    a_is_lower = bound_a <= bound_b
    deferred_ids = when(a_is_lower, col("set_aside_a")).when(
        ~a_is_lower, col("set_aside_b")
    )["order_id"]
    output_cols = [*_PAIR_COLUMNS, "pair_orders", "orders_a", "orders_b"]
    probes = candidates.select(
        *output_cols,
        when(a_is_lower, col("product_b"))
        .otherwise(col("product_a"))
        .alias("product_name"),
        deferred_ids.alias("unpaired"),
    ).where(col("pair_orders") + coalesce(array_size("unpaired"), lit(0)) >= min_orders)
    join_keys = "order_id", "product_name"
    item_lookup = Lookup(
        large_order_items.select(*join_keys, lit(True).alias("hit")), *join_keys
    )
    matches = item_lookup.join(
        probes.withColumn("order_id", explode_outer("unpaired")), "left"
    )
    match_counts = matches.groupBy(*output_cols).agg(count("hit").alias("hits"))
    return match_counts.withColumn(
        "pair_orders", col("pair_orders") + col("hits")
    ).drop("hits")

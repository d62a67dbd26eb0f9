"""Compare product pair mining and name clustering with brute-force all-pairs implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, concat, explode, lit

from salesmill.operators.baskets import product_pairs
from salesmill.operators.labels import product_name_clusters
from tests.compare import assert_same_rows, collect_rows
from tests.rows import make_sale_row, create_sales_df


@pytest.mark.parametrize(
    "min_orders, basket_limit, tile",
    [(2, 1, 500), (3, 5, 4), (3, 50, 500), (5, 2, 500)],
)
def test_product_pairs_match_brute_force(spark, min_orders, basket_limit, tile):
    rng = random.Random(5)
    names = [f"item {i}" for i in range(40)]
    orders = {
        f"O{n}": set(rng.sample(names, rng.choice([1, 2, 2, 3, 6]))) for n in range(120)
    }
    orders |= {f"big{n}": set(rng.sample(names, 30)) for n in range(3)}
    ignored_rows = [
        make_sale_row(order_id=None, product_name=names[0]),
        make_sale_row(order_id="O1", product_name="nan"),
        make_sale_row(order_id="Z", quantity=0),
    ]
    rows = [
        make_sale_row(order_id=order, product_name=name)
        for order, basket in orders.items()
        for name in basket
    ]

    product_counts = Counter(name for basket in orders.values() for name in basket)
    pair_counts = Counter(
        pair for basket in orders.values() for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            product_counts[a],
            product_counts[b],
            count * len(orders) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_orders
    ]
    assert_same_rows(
        product_pairs(
            create_sales_df(spark, *rows, *rows[::3], *ignored_rows),
            min_orders,
            basket_limit,
            tile,
        ),
        expected,
    )


def test_product_pairs_avoid_enumerating_oversized_order(spark):
    """Enumerating the order's pairs would yield five billion rows, and the minimum support prunes no product."""
    product_name = concat(lit("item "), "id")
    order_ids = array(
        lit("huge"), concat(lit("own "), "id"), concat(lit("other "), "id")
    )
    large_df = spark.range(100_000).select(
        explode(order_ids).alias("order_id"),
        product_name.alias("product_name"),
        lit(1).alias("quantity"),
    )
    small_df = create_sales_df(
        spark,
        *(
            make_sale_row(order_id=order, product_name=f"item {n}")
            for order in "XY"
            for n in (1, 2)
        ),
    )
    pairs_df = product_pairs(large_df.unionByName(small_df.select(large_df.columns)))
    assert collect_rows(pairs_df, "product_a", "product_b", "pair_orders") == [
        ("item 1", "item 2", 3)
    ]


def test_name_clusters_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(
            long[:n] + long[n + 1 :] == short for n in range(len(long))
        )

    # Generate names from a small alphabet so that many are near-duplicates.
    rng = random.Random(6)
    names = {"".join(rng.choices("ab🎁 ", k=rng.randint(6, 9))) for _ in range(900)}
    names |= {"c" * length for length in range(5, 90)} | {
        "",
        " ",
        "\xa0",
        "ab  cd",
        " ab cd",
        "Ab cd",
    }
    long_name = "".join(rng.choices("xyz", k=3000))
    names |= {
        long_name,
        long_name[:-1] + "q",
        long_name[:1500] + long_name[1501:],
        "qq" + long_name[2:],
        "abcdefgh",
        "abcdefhg",
    }
    counts = {name: rng.randint(1, 3) for name in sorted(names)}

    normalized_names = {name: " ".join(name.split()) for name in names}
    clusters = {name: {name} for name in names}
    for first, second in combinations(names, 2):
        a, b = normalized_names[first], normalized_names[second]
        if a == b or (min(len(a), len(b)) >= 8 and is_one_edit_apart(a, b)):
            merged = clusters[first] | clusters[second]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda n: (-counts[n], n)),
            len(cluster),
            10.0 * sum(map(counts.get, cluster)),
        )
        for name, cluster in clusters.items()
    ]
    sales_df = create_sales_df(
        spark,
        *(
            make_sale_row(product_name=name)
            for name, count in counts.items()
            for _ in range(count)
        ),
    )
    assert_same_rows(product_name_clusters(sales_df), expected)

"""Compare skew-resistant query plans with their naive equivalents."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, asc, col, lit, spark_partition_id, when

from salesmill.plans.components import connected_components
from salesmill.plans.lookup import Lookup, salted_join
from salesmill.plans.quantiles import exact_quantiles
from salesmill.plans.running import with_running_totals
from salesmill.plans.scratch import materialize, scratch_folder
from salesmill.plans.session import run_concurrently, session_settings
from salesmill.sources.tables import create_dataframe
from tests.compare import assert_same_rows, explain_plan, collect_rows


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows are identical with key 0 and a tenth of the rest have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 > 0, col("id") % 500)
    return spark.range(0, 30_000, 1, 8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(0, 700, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(
        create_skewed_df(spark), spark.range(500).toDF("key"), ["key"]
    )
    assert (
        joined_df.withColumn("task", spark_partition_id())
        .where("key = 0")
        .select("task")
        .distinct()
        .count()
        >= 4
    )


def test_lookup_is_broadcast_only_when_small_in_memory(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "100k")
    keys_df = spark.range(500).toDF("key")
    assert "BroadcastHashJoin" in explain_plan(
        Lookup(keys_df, "key").join(create_skewed_df(spark))
    )
    compressible_df = keys_df.withColumn("text", array(lit("x" * 1000)))
    assert "Broadcast" not in explain_plan(
        Lookup(compressible_df, "key").join(create_skewed_df(spark))
    )


@pytest.mark.parametrize("most_sorted", [1_000_000, 1])
def test_exact_quantiles(spark, monkeypatch, most_sorted):
    monkeypatch.setattr("salesmill.plans.quantiles._MOST_SORTED_VALUES", most_sorted)
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(999)],
        "narrow": [100 + rng.random() / 1000 for _ in range(400)],
        "ties": [rng.choice([0.0, 0.0, 0.0001, -0.0001, 7.0]) for _ in range(250)],
        "one": [5.0],
        "two": [2.0, 1.0],
        "extreme": [-1e308, 1e308, 5e-324, math.inf],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    quantiles = {
        "low": Fraction(1, 4),
        "median": Fraction(1, 2),
        "high": Fraction(4, 5),
        "top": Fraction(1),
    }
    result_df = exact_quantiles(
        create_dataframe(spark, rows, "name string, value double"),
        ["name"],
        "value",
        **quantiles,
    )
    expected = [
        (
            name,
            len(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_running_totals_span_range_partitions_and_reset_per_group(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {"large": [i * 7 % 13 for i in range(900)], "small": [4, 5]}
    rows = [
        (name, key, amount)
        for name, amounts in groups.items()
        for key, amount in enumerate(amounts)
    ]
    df = create_dataframe(spark, reversed(rows), "section string, key int, amount int")
    result_df = with_running_totals(
        df, [asc("key")], ["section"], position=lit(1), reached=col("amount")
    )
    expected = [
        (name, key, key + 1, running_total, sum(amounts))
        for name, amounts in groups.items()
        for key, running_total in enumerate(accumulate(amounts))
    ]
    assert_same_rows(
        result_df.select("section", "key", "position", "reached", "reached_total"),
        expected,
    )


def test_connected_components_of_chain_star_and_pair(spark):
    expected = [set(range(200)), set(range(1000, 1100)), {-5, 5000}]
    chain = [(n, n + 1) for n in range(199)]
    star = [(n, 1050) for n in range(1000, 1100)]
    edges = [*chain, *star, (5000, -5), (-5, 5000), (9999, 9999)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_dataframe(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len, reverse=True) == expected


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "test").path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_session_settings_respect_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session_settings(spark, {configured_key: 99, unset_key: 1}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)

"""Canonicalize the product name and category label variants that remain after cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    octet_length,
    overlay,
    sequence,
    sha2,
    shiftleft,
    struct,
    when,
)

from salesmill.functions.text import is_fallback_name, normalize_whitespace
from salesmill.operators.totals import revenue_or_zero
from salesmill.plans.components import connected_components
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize
from salesmill.plans.session import run_concurrently, shuffle_partitions
from salesmill.schema import LEGACY_MISSING_MONTH, LEGACY_MISSING_TEXT, UNKNOWN

# Strings shorter than a SHA-256 hex digest are compared directly; the rest are compared by digest.
_DIGEST_LENGTH = 64


def filter_labelled_sales(sales: DataFrame) -> DataFrame:
    """Keep lines where neither the product name nor the category is a placeholder."""
    return sales.where(
        ~is_fallback_name(col("product_name")) & ~is_fallback_name(col("category"))
    )


def category_synonyms(sales: DataFrame) -> DataFrame:
    """Map each category label to the main category under which its products are usually sold.

    A product's main category is its most frequent one, and every line votes for the main category of its product.
    ``support`` is the winner's share of a label's votes. Ties are broken by highest line count, then by name.
    """
    pairs = materialize(
        filter_labelled_sales(sales)
        .groupBy("product_name", "category")
        .agg(count("*").alias("lines"))
    )
    label_counts = Lookup(
        pairs.groupBy("category").agg(F.sum("lines").alias("label_lines")), "category"
    )
    sort_key = struct(
        (-col("lines")).alias("lines"), (-col("label_lines")).alias("size"), "category"
    )
    main_categories = (
        label_counts.join(pairs)
        .groupBy("product_name")
        .agg(F.min(sort_key).alias("main"))
    )

    pairs_with_main = Lookup(main_categories, "product_name").join(pairs)
    grouped = pairs_with_main.groupBy(
        "category", "main.size", col("main.category").alias("main")
    )
    votes = (
        grouped.agg(F.sum("lines").alias("votes"))
        .groupBy("category")
        .agg(
            F.sum("votes").alias("row_count"),
            F.max("votes").alias("most"),
            min_by("main", struct(-col("votes"), "size", "main")).alias(
                "main_category"
            ),
        )
    )
    return votes.select(
        "category",
        "row_count",
        "main_category",
        (col("most") / col("row_count")).alias("support"),
    )


def product_name_clusters(sales: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each product name to the most frequent spelling in its cluster, with the cluster's size and revenue.

    Two names are linked if they match after whitespace normalization, or if both have at least ``min_length``
    characters and their Levenshtein distance is 1. Clusters are the connected components of the resulting graph.
    """
    totals = sales.groupBy("product_name").agg(
        count("*").alias("row_count"), revenue_or_zero().alias("revenue")
    )
    names = materialize(
        totals.withColumn("form", normalize_whitespace(col("product_name")))
    )
    nodes = materialize(
        names.groupBy("form")
        .agg(F.sum("row_count").alias("lines"))
        .select("form", _frequency_ordered_id())
    )

    components = connected_components(_one_edit_edges(nodes, min_length))
    clustered = nodes.join(components, "node", "left").select(
        "form", coalesce("component", "node").alias("cluster")
    )
    members = Lookup(clustered, "form").join(names)
    clusters = members.groupBy("cluster").agg(
        min_by("product_name", struct(-col("row_count"), "product_name")).alias(
            "canonical_name"
        ),
        count("*").alias("cluster_size"),
        F.sum("revenue").alias("cluster_revenue"),
    )
    return Lookup(clusters, "cluster").join(members).drop("cluster", "form", "revenue")


def standardized_sales(sales: DataFrame) -> DataFrame:
    """Apply canonical product names and main categories, adding ``is_renamed`` and ``is_relabelled`` flags.

    Each mapping is applied once. Legacy placeholders are then replaced with ``unknown``, including in ``month``.
    Identity mappings are filtered out before the join.
    """

    def build_lookup(mapping: DataFrame, source_col: str, target_col: str) -> Lookup:
        return Lookup(
            mapping.where(col(source_col) != col(target_col)).select(
                source_col, target_col
            ),
            source_col,
        )

    def replace_legacy_placeholder(label: Column, placeholder: str) -> Column:
        return when(label == placeholder, UNKNOWN).otherwise(label)

    name_lookup, category_lookup = run_concurrently(
        sales.sparkSession,
        lambda: build_lookup(
            product_name_clusters(sales), "product_name", "canonical_name"
        ),
        lambda: build_lookup(category_synonyms(sales), "category", "main_category"),
    )
    name = replace_legacy_placeholder(
        coalesce("canonical_name", "product_name"), LEGACY_MISSING_TEXT
    )
    category = replace_legacy_placeholder(
        coalesce("main_category", "category"), LEGACY_MISSING_TEXT
    )
    standardized_columns = {
        "product_name": name,
        "category": category,
        "month": replace_legacy_placeholder(col("month"), LEGACY_MISSING_MONTH),
        "is_renamed": name != col("product_name"),
        "is_relabelled": category != col("category"),
    }
    mapped = category_lookup.join(name_lookup.join(sales, "left"), "left")
    return mapped.withColumns(standardized_columns).select(
        *sales.columns, "is_renamed", "is_relabelled"
    )


def _frequency_ordered_id() -> Column:
    """Generate a unique node ID that is lower for frequent names, since those are what typos link to."""
    rarity = 63 - floor(log2("lines"))
    return (shiftleft(rarity, 57) + monotonically_increasing_id()).alias("node")


def _one_edit_edges(nodes: DataFrame, min_length: int) -> DataFrame:
    """Build edges connecting names at edit distance 1, using deletion keys to avoid pairwise comparison.

    Each normalized name is keyed by itself (position 0) and by each single-character deletion. A name links to any
    name equal to one of its keys. Names that share a key and position differ by one substitution, so an edge from each
    to the lowest node ID is enough to connect them. Each key has at most one name per position and character.
    """
    name, position = col("form"), col("position")
    deletion_key = when(position == 0, name).otherwise(
        overlay(name, lit(""), position, lit(1))
    )
    compact_key = when(octet_length("text") < _DIGEST_LENGTH, col("text")).otherwise(
        sha2("text", 256)
    )
    keys = (
        nodes.where(length(name) >= min_length)
        .repartition(shuffle_partitions(nodes.sparkSession), "node")
        .withColumn("position", explode(sequence(lit(0), length(name))))
        .select("node", position, deletion_key.alias("text"))
        .withColumn("text", compact_key)
        .repartition("text")
    )
    deletion_match = F.min(when(position == 0, col("node"))).over(
        Window.partitionBy("text")
    )
    substitution_match = F.min("node").over(Window.partitionBy("text", position))
    neighbours = keys.select(
        col("node").alias("a"),
        array(deletion_match, substitution_match).alias("others"),
    )
    return neighbours.select("a", explode("others").alias("b")).dropna()

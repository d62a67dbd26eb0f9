"""Measure term distribution divergence between the sources of each language and find their overrepresented terms."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    try_multiply,
    xxhash64,
)

from salesmill.llm.arrays import dictionary_encode
from salesmill.llm.term_counts import count_terms, source_groups
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize
from salesmill.plans.session import shuffle_partitions

# Proportions are fixed-point integers (billionths) to keep arithmetic exact. Additive smoothing adds 2 to each count.
_SCALE = 10**9
_SMOOTHING = 2
_CELLS_PER_BLOCK = 1 << 20
_MIN_TERMS_PER_SOURCE = 8


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """Compute pairwise distances and the most overrepresented terms for the sources of each language.

    A language's vocabulary is the terms found in at least ``min_docs`` of its documents; see :func:`count_terms`.
    Each term gets a smoothed proportion per source and for the whole language. Two proportions p and q differ by
    (p - q)^2 / (p + q), rounded down, and the sum over terms is the triangular discrimination (Topsøe, 2000).

    The result has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - For part ``pair``, the item is another source of the language, and the value is that sum over the vocabulary.
    - For part ``term``, the items are the source's ``top_terms`` most overrepresented terms relative to its language.

    Rows are ranked by descending value, then by the item's bytes. A null text, language or source is treated as
    empty, and long texts are never truncated. A source without terms still gets pair rows, with value 0 if the
    vocabulary is empty. Duplicate rows add to term frequency but not to document frequency. Other columns are
    ignored, and empty input produces no rows.
    """
    groups = source_groups(docs)
    counts = materialize(count_terms(docs, groups, min_docs))
    sizes = Lookup(_group_sizes(groups.table, counts), "group")
    proportions = sizes.join(counts.drop("lang")).withColumn(
        "p", _scaled_proportion(col("count"), "occurrences")
    )

    rank = row_number().over(
        Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    )
    pairs, terms = (
        df.select(
            "lang",
            "source",
            lit(part).alias("part"),
            "item",
            "value",
            rank.alias("rank"),
        )
        for part, df in (
            ("pair", _compute_source_distances(proportions, sizes.table)),
            ("term", _find_overrepresented_terms(proportions)),
        )
    )
    return pairs.union(terms.where(col("rank") <= top_terms))


def _group_sizes(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each group's ``occurrences`` of vocabulary terms, and its language's occurrences, ``terms`` and ``blocks``.

    A block is a partition of the vocabulary whose proportions for all sources fit in one task. Where possible there
    is a block per shuffle partition, provided each holds many more proportions than the source pairs it outputs.
    """
    group_totals = counts.groupBy("group").agg(F.sum("count").alias("occurrences"))
    lang_totals = counts.groupBy("lang").agg(
        F.sum("count").alias("lang_occurrences"), count_distinct("term").alias("terms")
    )
    lang_stats = (
        groups.groupBy("lang")
        .agg(F.count("*").alias("sources"))
        .join(lang_totals, "lang", "left")
        .fillna(0)
    )
    n_terms = col("terms")
    n_sources = col("sources")
    max_parallelism = floor(n_terms / (n_sources * _MIN_TERMS_PER_SOURCE))
    parallelism = least(max_parallelism, lit(shuffle_partitions(groups.sparkSession)))
    n_blocks = greatest(
        ceil(n_terms * n_sources / _CELLS_PER_BLOCK), parallelism, lit(1)
    )
    return (
        groups.join(group_totals, "group", "left")
        .fillna(0)
        .join(lang_stats.withColumn("blocks", n_blocks), "lang")
    )


def _scaled_proportion(count: Column, total_col: str) -> Column:
    """Compute a smoothed fixed-point proportion, falling back to decimals if the scaled count overflows 64 bits."""
    numerator = count + _SMOOTHING
    denominator = greatest(col(total_col) + _SMOOTHING * col("terms"), lit(1))
    products = (
        try_multiply(numerator.cast("bigint"), lit(_SCALE)),
        numerator.cast("decimal(20,0)") * _SCALE,
    )
    return 1 + coalesce(
        *(call_function("div", product, denominator) for product in products)
    )


def _find_overrepresented_terms(proportions: DataFrame) -> DataFrame:
    p, q = col("p"), col("q")
    terms = proportions.withColumn(
        "q", _scaled_proportion(col("lang_count"), "lang_occurrences")
    ).where(p > q)
    return terms.withColumns(
        {"item": col("term"), "value": call_function("div", (p - q) * (p - q), p + q)}
    )


def _compute_source_distances(proportions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute pairwise source distances by block of terms. Tasks emit only one partial sum per pair and block."""
    block_key = ["lang", "block"]
    cells = proportions.select(
        "lang", pmod(xxhash64("term"), "blocks").alias("block"), "term", "group", "p"
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    members = sizes.select(
        "lang",
        block_ids,
        "group",
        "source",
        _scaled_proportion(lit(0), "occurrences").alias("unseen"),
    )
    # Materialize one side to break the shared lineage and avoid ambiguous column references.
    cogrouped = cells.groupBy(*block_key).cogroup(
        materialize(members).groupBy(*block_key)
    )
    sums = cogrouped.applyInArrow(
        _compute_block_distances,
        "lang string, source string, item string, value bigint",
    )
    symmetric_pairs = stack(lit(2), "source", "item", "item", "source").alias(
        "source", "item"
    )
    return (
        sums.groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", symmetric_pairs, "value")
    )


def _compute_block_distances(cells: pa.Table, members: pa.Table) -> pa.Table:
    """Compute pairwise source distances for one block of terms.

    Start from a baseline in which every term is unseen, then correct for terms that occur in either source of a pair.
    """
    members = members.sort_by("group")
    unseen_probs = members["unseen"].to_numpy()
    term_idx, terms = dictionary_encode(cells["term"])
    source_idx = pc.index_in(cells["group"], members["group"]).to_numpy()
    probs = np.tile(unseen_probs, (len(terms), 1))
    has_term = np.zeros((len(terms), len(members)), bool)
    probs[term_idx, source_idx], has_term[term_idx, source_idx] = (
        cells["p"].to_numpy(),
        True,
    )

    baseline = _triangular_discrimination(unseen_probs[:, None], unseen_probs)
    corrections = np.zeros_like(baseline)
    for i in range(len(members)):
        rows = np.flatnonzero(has_term[:, i])
        # Assign shared terms to the lower-indexed source to avoid double counting.
        mask = ~has_term[rows] | (np.arange(len(members)) > i)
        corrections[i] = (
            _triangular_discrimination(probs[rows, i, None], probs[rows]) - baseline[i]
        ).sum(0, where=mask)
    distances = len(terms) * baseline + corrections + corrections.T
    i, j = np.triu_indices(len(members), 1)
    pairs = (
        members.select(["lang", "source"])
        .take(i)
        .append_column("item", members["source"].take(j))
    )
    return pairs.append_column("value", pa.array(distances[i, j]))


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)

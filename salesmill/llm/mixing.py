"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salesmill.llm.findings import restore_column_order
from salesmill.llm.words import split_words
from salesmill.plans.lookup import Lookup
from salesmill.plans.names import private_name
from salesmill.plans.scratch import materialize

# Each histogram refines one bin of the previous one. Ranks are log-odds, so a bin at the finest resolution holds at
# most 1/262,144 of a source's documents.
_BINS_PER_UNIT = (4, 512, 65536)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_idx % len(cycle)])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (copies times size).

    A budget of ``share`` times the corpus size is allocated to the sources in ``weights`` in proportion to
    ``weight``. Each source is capped at ``max_copies`` times its own size, and the excess is redistributed to the
    others. ``size`` defaults to the word count of ``text``.

    Every document first gets as many full copies as its source's target allows. To fill the remainder, documents are
    ranked by random odds divided by inclusion odds, which are proportional to ``size ** size_power``, and get one
    extra copy in rank order until the target is met as closely as whole documents allow. The sample size is therefore
    fixed in words. The random odds are hashed from ``seed`` and ``doc_id``, so reruns and task retries are
    deterministic.

    Null is treated as a regular source, sources without a positive weight get no copies, and duplicate weights are
    summed. Null and empty texts have size 0. Duplicate rows each count and get the same number of copies. No text is
    shuffled as long as the per-source plan is small enough to broadcast, and no source is ever fully sorted. Long
    texts are never truncated, and empty input produces no rows.
    """
    size = (
        word_count(col("text"))
        if size is None
        else coalesce(size.cast("bigint"), lit(0))
    )
    docs = docs.withColumn("size", size)
    rank = _pareto_rank(size_power, seed)
    ranked = materialize(
        docs.select(_source_key().alias("key"), "size", rank.alias("rank"))
    )
    targets = materialize(_compute_targets(ranked, weights, share, max_copies))

    key_col = private_name("source")
    plan_col = private_name("plan")
    plans = targets.join(_compute_rank_cutoffs(ranked, targets), "key", "left")
    plans = plans.select(
        col("key").alias(key_col),
        struct("source_size", "target", "whole", "cutoff").alias(plan_col),
    )
    joined = restore_column_order(
        docs, Lookup(plans, key_col).join(docs.withColumn(key_col, _source_key()))
    )
    is_sampled = coalesce(rank < col(plan_col)["cutoff"], lit(False))
    copies = col(plan_col)["whole"] + is_sampled.cast("bigint")
    source_cols = {name: col(plan_col)[name] for name in ("source_size", "target")}
    return joined.withColumns(
        source_cols | {"copies": copies, "taken": copies * col("size")}
    ).drop(key_col, plan_col)


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode each row from :func:`mix_sources` into ``copies`` rows, numbered from 1 in ``copy``."""
    return mixed.where(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _pareto_rank(size_power: float, seed: int) -> Column:
    """Return log(random odds / inclusion odds), or null for size 0. The constant per-source factor is omitted."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 12)
    uniform = (hash_bits + 0.5) / float(2**52)
    return log(uniform / (1 - uniform)) - size_power * log("size")


def _compute_targets(
    ranked: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target size, number of full copies and remaining words to sample.

    This is a water-filling allocation. Sorting by capacity over weight puts the capped sources first. Each position
    gives a candidate level (words per unit of weight), assuming all preceding sources are capped. The largest
    candidate is the actual level.
    """
    grouped_weights = weights.where(col("weight") > 0).groupBy(
        _source_key().alias("key")
    )
    sources = ranked.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "key",
        "left",
    )
    capacity = (col("source_size") * max_copies).cast("double")
    global_window = Window.partitionBy()
    asc_window = global_window.orderBy(
        (capacity / col("weight")).asc_nulls_last(), "key"
    )
    allocated = coalesce(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    desc_window = global_window.orderBy(
        (capacity / col("weight")).desc_nulls_first(), desc("key")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    levels = sources.withColumn(
        "level",
        (share * F.sum("source_size").over(global_window) - allocated)
        / remaining_weight,
    )
    target = least(
        capacity, coalesce(F.max("level").over(global_window) * col("weight"), lit(0.0))
    )
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_copies * col("source_size")
    return levels.select("key", "source_size", target.alias("target")).withColumns(
        {"whole": full_copies, "rest": remainder}
    )


def _compute_rank_cutoffs(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the rank below which each source's documents are sampled, using successively finer histograms."""
    ranked = ranked.where(col("size") > 0)
    candidates = Lookup(targets.select("key", col("rest").alias("room")), "key").join(
        ranked
    )
    for bins_per_unit in _BINS_PER_UNIT:
        rank_bin = floor(col("rank") * bins_per_unit).alias("bin")
        histogram = _with_remaining_budget(candidates, rank_bin)
        cutoff_bins = histogram.where(
            (col("room") >= 0) & (col("room") < col("size"))
        ).drop("size")
        candidates = Lookup(cutoff_bins, "key", "bin").join(
            ranked.select("*", rank_bin)
        )

    rank = col("bin")
    bin_end = (floor(rank * bins_per_unit) + 1) / bins_per_unit
    cutoff = when(col("size") / 2 > col("room"), rank).otherwise(bin_end)
    return (
        _with_remaining_budget(candidates, col("rank").alias("bin"))
        .groupBy("key")
        .agg(F.min(cutoff).alias("cutoff"))
    )


def _with_remaining_budget(candidates: DataFrame, rank_bin: Column) -> DataFrame:
    """Sum ``size`` per bin and set ``room`` to the source's remaining sampling budget after all preceding bins."""
    histogram = candidates.groupBy("key", "room", rank_bin).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(Window.partitionBy("key").orderBy("bin")) - col(
        "size"
    )
    return histogram.withColumn("room", col("room") - preceding_size)

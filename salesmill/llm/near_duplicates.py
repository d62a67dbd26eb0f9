"""Group near-duplicates using MinHash LSH with tensored bands (Andoni and Indyk, 2006), verified on full shingle sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)

from salesmill.llm.batches import make_text_udf
from salesmill.llm.findings import KeyedResults
from salesmill.llm.set_overlap import count_overlaps, spanning_links
from salesmill.llm.words import TokenizedTexts, distinct, mix64
from salesmill.plans.components import connected_components
from salesmill.plans.lookup import Lookup, salted_join
from salesmill.plans.names import private_name
from salesmill.plans.scratch import materialize, materialize_measured
from salesmill.plans.session import shuffle_partitions

_SKETCH = "n_shingles bigint, set_digest binary, half_keys array<bigint>"
_SHINGLES_AT_ONCE = 1024
# Approximate maximum shingles per chunk. Short texts count as a minimum size, which also caps documents per chunk.
_CHUNK_SHINGLES = 1 << 18
_LEAST_SHINGLES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Each text gets ``half_keys`` keys of ``half_size`` minhashes, and each pair of half keys forms the key of one LSH
    table. With the defaults, 96 minhashes give 276 tables of 8 minhashes each; standard banding would need 2,208.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 24
    half_size: int = 4

    @property
    def miss_probability(self) -> float:
        """Probability that a pair exactly at the threshold shares no LSH bucket (6 in 100,000 by default)."""
        p_match = (self.percent / 100) ** self.half_size
        return (1 - p_match) ** self.half_keys + self.half_keys * p_match * (
            1 - p_match
        ) ** (self.half_keys - 1)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum connected id) and ``kept`` for every row.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than a shingle counts as one shingle. Null texts and texts without words match nothing. Rows with a null id also
    match nothing and are kept with a null component. Rows that share an id are treated as one document with several
    texts. Texts are never truncated, and empty input returns no rows.

    Identical shingle sets are deduplicated first. The members of each LSH bucket are then compared with its minimum-id
    member, which connects a duplicate group of any size in linear time. Documents that share a bucket but are still
    unconnected go through an exact prefix filter, so no candidate is missed and a common passage doesn't pair up every
    document that contains it.

    Candidate pairs are never materialized. Similar documents are assigned to chunks of bounded size, and each pair of
    chunks forms a tile. A shingle set is sent once to each tile in which it has a candidate, and each tile returns a
    spanning forest of its matches.
    """
    sketches = _build_sketches(docs, similarity)
    duplicates = _find_duplicate_ids(docs, sketches, similarity)
    labelled = duplicates.attach(sketches.select("doc_id", "n_shingles"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the minimum id per :func:`find_near_duplicate_groups` group."""
    sketches = _build_sketches(docs, similarity)
    flag_col = private_name("dropped")
    dropped_ids = _find_duplicate_ids(docs, sketches, similarity).table.select(
        "doc_id", lit(True).alias(flag_col)
    )
    repeated_ids = (
        sketches.groupBy("doc_id")
        .count()
        .where((col("count") > 1) & col("doc_id").isNotNull())
    )
    repeated_ids = materialize(
        repeated_ids.select("doc_id", lit(False).alias(flag_col))
    )
    flagged = KeyedResults(
        dropped_ids.union(repeated_ids)
        .groupBy("doc_id")
        .agg(F.max(flag_col).alias(flag_col))
    ).attach(docs)
    unique_docs = flagged.where(col(flag_col).isNull()).drop(flag_col)
    if repeated_ids.isEmpty():
        return unique_docs
    versions = flagged.where(~col(flag_col)).drop(flag_col).groupBy("doc_id")
    first_versions = versions.agg(
        min_by(struct("*"), to_json(struct("*"))).alias(flag_col)
    )
    return unique_docs.unionByName(first_versions.select(f"{flag_col}.*"))


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_udf = make_text_udf(partial(_sketch_texts, similarity=similarity), _SKETCH)
    return materialize(
        docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )


def _find_duplicate_ids(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> KeyedResults:
    """Return ``(doc_id, component_id)`` for each document connected to a smaller id."""
    valid_sketches = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    unique_sketches = valid_sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("n_shingles").alias("n_shingles"),
        first("half_keys").alias("half_keys"),
    )
    unique_sketches = materialize(unique_sketches)
    canonical_ids = Lookup(
        unique_sketches.where(col("copies") > 1).select(
            "set_digest", col("doc_id").alias("a")
        ),
        "set_digest",
    )
    exact_links = canonical_ids.join(
        valid_sketches.select("set_digest", col("doc_id").alias("b"))
    ).select("a", "b")

    nodes = _assign_chunks(_with_shared_half_keys(unique_sketches))
    texts = KeyedResults(nodes.select("doc_id").distinct()).matched(
        docs.select("doc_id", "text")
    )
    shingle_udf = make_text_udf(
        partial(_signed_shingle_sets, length=similarity.shingle_words), "array<bigint>"
    )
    shingles = materialize(texts.select("doc_id", shingle_udf("text").alias("set")))
    star_links = _find_links_in_tiles(
        _find_star_candidates(nodes, similarity), shingles, similarity
    )
    labels = materialize(_label_components_by_min_id(star_links.union(exact_links)))

    labelled = nodes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    unresolved = _find_docs_in_mixed_buckets(
        materialize(labelled.withColumn("component", coalesce("component", "doc_id")))
    )
    unresolved = materialize(unresolved.join(shingles, "doc_id"))
    candidates = _find_prefix_candidates(
        _get_prefix_shingles(unresolved, similarity), similarity
    )
    prefix_links = _find_links_in_tiles(
        candidates, unresolved.select("doc_id", "set"), similarity
    )
    links, metrics = materialize_measured(prefix_links, links=count("*"))
    if metrics["links"]:
        labels = _label_components_by_min_id(labels.toDF("a", "b").union(links))
    return KeyedResults(
        labels.where(col("node") != col("component")).toDF("doc_id", "component_id")
    )


def _label_components_by_min_id(links: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labelling each connected component with its minimum id.

    Each component forms a star graph, so the result converges in one pass when reused as links.
    """
    labels = materialize(connected_components(links))
    min_ids = Lookup(
        labels.groupBy("component").agg(F.min("node").alias("least")), "component"
    )
    return min_ids.join(labels).select("node", col("least").alias("component"))


def _with_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Collect the half keys each sketch shares with others, using the most frequent one as its ``home``."""
    half_keys = sketches.select(
        "doc_id", "n_shingles", explode("half_keys").alias("half")
    )
    shared_keys = Lookup(
        half_keys.groupBy("half").count().where(col("count") > 1), "half"
    )
    nodes = (
        shared_keys.join(half_keys)
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_set("half")).alias("halves"),
            max_by("half", struct("count", "half")).alias("home"),
        )
    )
    return materialize(nodes.where(size("halves") > 1))


def _assign_chunks(nodes: DataFrame) -> DataFrame:
    """Replace ``home`` with a ``chunk`` id, hash-partitioning oversized groups into as many chunks as needed."""
    num_chunks = ceil(
        F.sum(greatest("n_shingles", lit(_LEAST_SHINGLES))) / _CHUNK_SHINGLES
    ).alias("parts")
    large_groups = Lookup(
        nodes.groupBy("home").agg(num_chunks).where(col("parts") > 1), "home"
    )
    chunk_id = xxhash64("home", pmod(xxhash64("doc_id"), "parts"))
    return materialize(
        large_groups.join(nodes, "left")
        .withColumn("chunk", chunk_id)
        .drop("home", "parts")
    )


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and LSH table, with a bucket key hashed from a pair of the node's half keys."""
    exploded = nodes.select("*", posexplode("halves").alias("place", "first"))
    pairs = exploded.withColumn(
        "second", explode(F.slice("halves", col("place") + 2, size("halves")))
    )
    return pairs.select(
        xxhash64("first", "second").alias("bucket"), *nodes.drop("halves").columns
    )


def _find_star_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each bucket member with the bucket's centre (its minimum id).

    Returns ``(doc_id, chunk, other)`` for both sides of each pair, where ``other`` is the chunk of the opposite side.
    """
    members = _assign_lsh_buckets(nodes)
    centre_aggs = (
        min_by(name, "doc_id").alias(f"centre_{name}")
        for name in ("doc_id", "n_shingles", "chunk")
    )
    bucket_stats = members.groupBy("bucket").agg(
        *centre_aggs, F.max("doc_id").alias("last")
    )
    centres = Lookup(
        bucket_stats.where(col("centre_doc_id") < col("last")).drop("last"), "bucket"
    )
    sizes = (col("n_shingles"), col("centre_n_shingles"))
    is_candidate = (col("centre_doc_id") < col("doc_id")) & _meets_similarity_threshold(
        least(*sizes), sum(sizes), similarity
    )
    both_sides = stack(
        lit(2),
        "doc_id",
        "chunk",
        "centre_chunk",
        "centre_doc_id",
        "centre_chunk",
        "chunk",
    )
    return (
        centres.join(members)
        .where(is_candidate)
        .select(both_sides.alias("doc_id", "chunk", "other"))
    )


def _find_docs_in_mixed_buckets(labelled: DataFrame) -> DataFrame:
    """Return ``(doc_id, component, chunk)`` for documents that share a bucket with another component."""
    members = _assign_lsh_buckets(labelled.drop("n_shingles", "chunk"))
    mixed_buckets = Lookup(
        _find_cross_component_keys(members, "bucket").select("bucket"), "bucket"
    )
    doc_ids = mixed_buckets.join(members, "left_semi").select("doc_id").distinct()
    return (
        labelled.join(doc_ids, "doc_id")
        .groupBy("doc_id", "component")
        .agg(F.min("chunk").alias("chunk"))
    )


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one component, with their row count as ``holders``."""
    is_cross_component = (F.min("component") < F.max("component")).alias("several")
    return (
        rows.groupBy(key)
        .agg(is_cross_component, count("*").alias("holders"))
        .where("several")
        .drop("several")
    )


def _get_prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``shingle`` in each text's prefix, for prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    Under a global ordering and an 80% threshold, two matching sets must share a shingle in the first fifth of each.
    Shingles unique to one component sort first and cannot match, so most texts produce no rows. ``n_left`` counts a
    shingle and those after it, an upper bound on the overlap if it is the first shared shingle (Xiao et al., 2008).
    """
    doc_cols = ["doc_id", "component", "chunk", "n_shingles"]
    exploded = shingle_sets.withColumn("n_shingles", size("set")).select(
        *doc_cols, explode("set").alias("shingle")
    )
    shared = Lookup(_find_cross_component_keys(exploded, "shingle"), "shingle").join(
        exploded
    )
    by_frequency = shared.groupBy(*doc_cols).agg(
        sort_array(collect_set(struct("holders", "shingle"))).alias("rarest")
    )
    prefix_length = (
        size("rarest") - ceil(col("n_shingles") * similarity.percent / 100) + 1
    )
    prefix = F.slice("rarest", 1, greatest(prefix_length, lit(0)).cast("int"))[
        "shingle"
    ]
    indexed = by_frequency.select(
        *doc_cols,
        size("rarest").alias("n_shared"),
        posexplode(prefix).alias("place", "shingle"),
    )
    return materialize(
        indexed.select(
            *doc_cols, "shingle", (col("n_shared") - col("place")).alias("n_left")
        )
    )


def _find_prefix_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, chunk, other)`` for each chunk where another component shares a document's prefix shingle.

    For each shingle, the largest component is joined only to chunks that contain members of other components
    (``is_outsider``), which avoids joining it with itself.
    """
    component_counts = (
        prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    )
    largest = component_counts.agg(
        max_by("component", struct("count", "component")).alias("largest")
    )
    members = (
        Lookup(largest, "shingle")
        .join(prefixes)
        .withColumn("is_outsider", expr("component != largest"))
    )
    chunk_stats = members.groupBy(
        "shingle", col("is_outsider").alias("of_outsiders"), col("chunk").alias("other")
    ).agg(
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        ),
        F.min("n_shingles").alias("least_size"),
        F.max("n_left").alias("most_left"),
    )
    probe_flags = when(col("is_outsider"), lit([True, False])).otherwise(lit([True]))
    probes = members.withColumn("of_outsiders", explode(probe_flags))
    is_candidate = _meets_similarity_threshold(
        least("n_left", "most_left"), col("n_shingles") + col("least_size"), similarity
    )
    joined = salted_join(probes, materialize(chunk_stats), ["shingle", "of_outsiders"])
    is_cross_component = ~col("component").eqNullSafe(col("only_component"))
    return joined.where(is_cross_component & is_candidate).select(
        "doc_id", "chunk", "other"
    )


def _meets_similarity_threshold(
    overlap: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    similarity: SimilarityConfig,
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return 100 * overlap >= similarity.percent * (size_sum - overlap)


def _find_links_in_tiles(
    candidates: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the candidates in each tile (pair of chunks) and return links ``(a, b)`` that connect all matches."""
    tile_key = [
        least("chunk", "other").alias("low"),
        greatest("chunk", "other").alias("high"),
    ]
    doc_tiles = candidates.groupBy("doc_id").agg(
        collect_set(struct(*tile_key, "chunk")).alias("tiles")
    )
    tiled_sets = doc_tiles.join(shingles, "doc_id").select(
        inline("tiles"), col("doc_id").cast("bigint"), "set"
    )
    tiled_sets = tiled_sets.repartition(
        shuffle_partitions(tiled_sets.sparkSession), "low", "high"
    ).sortWithinPartitions("low", "high")
    links = tiled_sets.mapInArrow(
        partial(_verify_candidates, similarity=similarity), "a bigint, b bigint"
    )
    return links.select(
        *(col(name).cast(shingles.schema["doc_id"].dataType) for name in "ab")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = np.split(
            batch["set"].flatten().to_numpy(),
            np.cumsum(batch["set"].value_lengths().to_numpy()),
        )
        return zip(
            *(batch[name].to_pylist() for name in ("low", "high", "chunk", "doc_id")),
            shingle_sets,
        )

    for chunk_pair, tile_rows in groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(0, 1)
    ):
        tile_rows = list(tile_rows)
        sides = [
            [row[3:] for row in tile_rows if row[2] == chunk and len(row[4])]
            for chunk in chunk_pair
        ]
        if all(sides):
            (left_ids, left_sets), (right_ids, right_sets) = (
                zip(*side) for side in sides
            )
            size_sums = np.add.outer(
                list(map(len, left_sets)), list(map(len, right_sets))
            )
            i, j = np.nonzero(
                _meets_similarity_threshold(
                    count_overlaps(left_sets, right_sets), size_sums, similarity
                )
            )
            yield pa.record_batch(
                list(spanning_links(np.take(left_ids, i), np.take(right_ids, j))),
                ["a", "b"],
            )


def _shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts, lower=True)
    shingles = words.windows(length)
    return [
        (
            distinct(shingles[start : end - length + 1])
            if end - start >= length
            else words.windows(max(end - start, 1), start, end)
        )
        for start, end in words.ranges()
    ]


def _signed_shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    return [shingles.view(np.int64) for shingles in _shingle_sets(texts, length)]


def _sketch_texts(texts: Sequence[bytes], similarity: SimilarityConfig) -> list[tuple]:
    num_hashes = similarity.half_keys * similarity.half_size
    salts = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
    multipliers = (salts.astype(np.uint32) | np.uint32(1))[:, None]
    shingle_sets = _shingle_sets(texts, similarity.shingle_words)
    signatures = np.full(
        (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
            hashed = multipliers * shingles[start : start + _SHINGLES_AT_ONCE].astype(
                np.uint32
            )
            np.minimum(signature, hashed.min(axis=1), out=signature)
    half_keys = (
        mix64(signatures + salts)
        .reshape(len(shingle_sets), similarity.half_keys, -1)
        .sum(axis=2)
        .view(np.int64)
    )
    return [
        (len(shingles), xxhash.xxh3_128_digest(shingles), keys)
        for shingles, keys in zip(shingle_sets, half_keys)
    ]

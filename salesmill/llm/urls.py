"""Allow or block URLs using an on-disk rule index sorted by hash digest."""

import math
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    least,
    left,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
    zip_with,
)

from salesmill.plans.names import private_name
from salesmill.plans.scratch import materialize_measured, scratch_folder

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
# Key suffix for per-host index entries. This character never appears in a URL's host or path.
_HOST_MARK = "?"
_ENTRY_BYTES = 24


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return _fold(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


class UrlRules:
    """An index of ``(host, path, verdict)`` rules. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest match takes precedence, with ties broken by the longer host.

    Spark sorts the rules by the xxHash64 of host plus path and writes shards of about ``shard_bytes``. Executors
    fetch and memory-map the shards, so the index can exceed the heap size and is never collected to the driver.
    ``digest_bits`` truncates the digests, which adds full-string comparisons but does not change results. Each host
    also has an entry listing its rules' path lengths, so only path prefixes of those lengths are looked up.

    Rules with no host, no verdict or a query string are ignored. A null path is treated as empty, and a non-empty
    path gets a leading slash if it lacks one. Conflicting verdicts for a rule resolve to the last alphabetically, so
    ``block`` overrides ``allow``.
    """

    def __init__(
        self, rules: DataFrame, shard_bytes: int = 64 << 20, digest_bits: int = 64
    ):
        spark = rules.sparkSession
        path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
        valid_rules = rules.where((col("host") != "") & col("verdict").isNotNull())
        valid_rules = valid_rules.where(~concat("host", path).contains(_HOST_MARK))
        grouped_rules = valid_rules.groupBy(
            _fold(col("host")).alias("host"), path.alias("path")
        )
        entries, metrics = materialize_measured(
            grouped_rules.agg(F.max("verdict").alias("verdict")),
            size=F.sum(octet_length(concat("host", "path", "verdict")) + _ENTRY_BYTES),
            labels=F.max(size(split("host", r"\."))),
        )
        self._most_labels = metrics["labels"] or 1
        self._unused_bits = 64 - digest_bits

        path_lengths = concat_ws(
            ",", collect_set(F.length("path").cast("string"))
        ).alias("value")
        host_entries = entries.groupBy(
            concat("host", lit(_HOST_MARK)).alias("key")
        ).agg(path_lengths)
        index_entries = host_entries.union(
            entries.select(concat("host", "path"), "verdict")
        )
        index_entries = index_entries.withColumn("digest", self._digest(col("key")))
        shards = index_entries.repartitionByRange(
            math.ceil((metrics["size"] or 1) / shard_bytes), "digest"
        )
        shard_dir = (scratch_folder(spark, "url-rules") / "shards").path
        serialized_shards = shards.sortWithinPartitions("digest").mapInArrow(
            _serialize_shard, "image binary"
        )
        serialized_shards.select(col("image").cast("string")).write.option(
            "compression", "none"
        ).text(shard_dir)
        listing = (
            spark.read.format("binaryFile").load(shard_dir).where(col("length") > 0)
        )
        files = [file.path for file in listing.select("path").collect()]
        for file in files:
            spark.sparkContext.addFile(file)
        self._files = [file.rpartition("/")[2] for file in files]

    def judge(self, pages: DataFrame, default: str = "allow") -> DataFrame:
        """Add ``host``, ``path``, ``rule`` (host plus path, or null) and ``verdict`` for each row's ``url``.

        A null URL, or one without ``://``, gets an empty host and path and the ``default`` verdict. URLs are never
        truncated, duplicate rows are preserved, and empty input returns no rows. No shuffle is required.
        """
        hosts_col, rules_col, values_col = map(
            private_name, ("hosts", "rules", "values")
        )
        parsed = pages.withColumns(
            {"host": url_host(col("url")), "path": url_path(col("url"))}
        )
        label_counts = sequence(
            lit(1), least(size(split("host", r"\.")), lit(self._most_labels))
        )
        suffixes = transform(
            label_counts,
            lambda n: call_function("substring_index", "host", lit("."), -n),
        )
        parsed = parsed.withColumn(hosts_col, suffixes)
        host_keys = transform(hosts_col, lambda host: concat(host, lit(_HOST_MARK)))

        def build_candidates(host: Column, path_lengths: Column) -> Column:
            def build_rule(length: Column) -> Column:
                rule = concat(host, left("path", length.cast("int")))
                return struct(
                    F.length(rule).alias("length"),
                    F.length(host).alias("of_host"),
                    rule.alias("rule"),
                )

            return transform(split(path_lengths, ","), build_rule)

        parsed = parsed.withColumn(values_col, self._look_up(host_keys))
        parsed = parsed.withColumn(
            rules_col,
            flatten(array_compact(zip_with(hosts_col, values_col, build_candidates))),
        )
        parsed = parsed.withColumn(values_col, self._look_up(col(rules_col)["rule"]))
        candidates = zip_with(
            rules_col,
            values_col,
            lambda rule, verdict: rule.withField("verdict", verdict),
        )
        best_match = array_max(
            F.filter(candidates, lambda rule: rule["verdict"].isNotNull())
        )
        result_cols = {
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        }
        return parsed.withColumns(result_cols).drop(hosts_col, rules_col, values_col)

    def _digest(self, key: Column) -> Column:
        return shiftright(xxhash64(key), self._unused_bits)

    def _look_up(self, keys: Column) -> Column:
        """Return the stored value for each key in an array, or null where the key is missing."""
        files = self._files

        def look_up(keys: pa.Array, digests: pa.Array) -> pa.Array:
            offsets = np.append(0, np.cumsum(keys.value_lengths().to_numpy()))
            return pa.ListArray.from_arrays(
                offsets, _probe(files, keys.flatten(), digests.flatten().to_numpy())
            )

        # Mark the UDF nondeterministic so Spark doesn't inline it into every expression that uses its result.
        return arrow_udf(look_up, "array<string>").asNondeterministic()(
            keys, transform(keys, self._digest)
        )


def _fold(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _serialize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition as one uncompressed Arrow stream, allowing zero-copy reads once memory-mapped."""
    batches = list(batches)
    if batches:
        shard = pa.Table.from_batches(batches).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, shard.schema) as writer:
            writer.write_table(shard)
        yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()])], ["image"])


def _probe(files: Sequence[str], keys: pa.Array, digests: np.ndarray) -> pa.Array:
    """Return each key's value, or null if missing. Hash collisions are resolved by comparing the full keys."""
    matched_indices = [np.zeros(0, int)]
    values = [pa.array([], pa.string())]
    for file in files:
        with pa.memory_map(SparkFiles.get(file)) as mapped_file:
            shard = pa.ipc.open_stream(mapped_file).read_next_batch()
            shard_digests = shard["digest"].to_numpy()
            key_indices = np.flatnonzero(
                (shard_digests[0] <= digests) & (digests <= shard_digests[-1])
            )
            positions, ends = (
                np.searchsorted(shard_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            while (has_candidates := positions < ends).any():
                key_indices, positions, ends = (
                    key_indices[has_candidates],
                    positions[has_candidates],
                    ends[has_candidates],
                )
                is_match = pc.equal(
                    shard["key"].take(positions), keys.take(key_indices)
                ).to_numpy(zero_copy_only=False)
                matched_indices.append(key_indices[is_match])
                values.append(shard["value"].take(positions[is_match]))
                positions = positions + 1
    return pa.concat_arrays(values).take(
        pc.index_in(np.arange(len(keys)), pa.array(np.concatenate(matched_indices)))
    )

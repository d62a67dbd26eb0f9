"""Skew-tolerant many-to-one joins against lookup tables of any size."""

from collections.abc import Sequence
from copy import copy
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from salesmill.plans.names import private_name
from salesmill.plans.scratch import materialize_measured
from salesmill.plans.session import shuffle_partitions

_HOT_KEY_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000
_WORD_BYTES = 8


class Lookup:
    """A lookup table with one row per join key, materialized and sized once for reuse across joins.

    If its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled, with hot keys salted across all tasks.
    Adaptive query execution alone does neither: it shuffles the input before discovering that an aggregate is
    small, and it doesn't split a skewed join whose other side comes directly from an aggregation.
    """

    def __init__(self, table: DataFrame, *key: str):
        self.key = list(key)
        row_bytes = reduce(add, map(_estimate_field_bytes, table.schema.fields))
        self.table, metrics = materialize_measured(table, size=F.sum(row_bytes))
        broadcast_threshold = (
            table.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        self.size = metrics["size"] or 0
        self.is_small = self.size <= broadcast_threshold

    def where(self, condition: Column) -> "Lookup":
        """Return a filtered lookup. A broadcastable table stays broadcastable, so it isn't rematerialized or sized."""
        if not self.is_small:
            return Lookup(self.table.where(condition), *self.key)
        filtered = copy(self)
        filtered.table = self.table.where(condition)
        return filtered

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table on the join key; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return df.join(broadcast(self.table), self.key, how)
        return salted_join(df, self.table, self.key, how)


def salted_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``df`` across all shuffle partitions.

    Hot keys are detected by sampling, which affects only partitioning, never the join result. The salt comes from
    the input partition ID, so it distributes even identical rows and is deterministic across task retries.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*key)
    sample = df.select(key_hash.alias("key")).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    hot_keys = sample.stat.freqItems(
        ["key"], support=1 / min(2 * num_salts, _MAX_HOT_KEYS)
    ).first()[0]
    is_hot = key_hash.isin(hot_keys)
    salt_col = private_name("salt")
    salted = df.withColumn(
        salt_col, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = table.withColumn(
        salt_col, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated.hint("merge"), [*key, salt_col], how).drop(salt_col)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's in-memory size in bytes, which can be 100 times its size in Parquet."""
    value = col(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(_WORD_BYTES)
    return coalesce(octet_length(value), lit(0)).cast("bigint") + 2 * _WORD_BYTES

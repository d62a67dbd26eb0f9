"""Join per-document results back to the corpus without shuffling the text of unmatched documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from salesmill.plans.lookup import Lookup
from salesmill.plans.names import private_name
from salesmill.plans.scratch import materialize

_ROWS_PER_WORD = 4
_ROWS_PER_FULL_WORD = 32
_MAX_FILTER_WORDS = 1 << 22


class KeyedResults:
    """A materialized results table with at most one row per join ``key`` (``doc_id`` by default).

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead and used only to select
    the documents that need the shuffle join. The filter is sized by row count, up to 2^22 64-bit words. If it would
    be saturated even at that size, it is skipped and all documents are joined.
    """

    def __init__(self, table: DataFrame, *key: str):
        self._lookup = Lookup(table, *(key or ["doc_id"]))
        self.table = self._lookup.table
        self.size = self._lookup.size
        self._word = private_name("word")
        self._bits = private_name("bits")
        self._filter = None
        if (
            not self._lookup.is_small
            and (n_rows := self.table.count())
            <= _MAX_FILTER_WORDS * _ROWS_PER_FULL_WORD
        ):
            self._words = min(n_rows // _ROWS_PER_WORD + 1, _MAX_FILTER_WORDS)
            grouped = self.table.groupBy(self._filter_word().alias(self._word))
            self._filter = materialize(
                grouped.agg(bit_or(self._filter_bits()).alias(self._bits))
            )

    def matched(self, docs: DataFrame) -> DataFrame:
        """Inner join ``docs`` with the results table."""
        return self._lookup.join(
            docs if self._filter is None else self._sifted(docs, possible=True)
        )

    def attach(self, docs: DataFrame) -> DataFrame:
        """Left join ``docs`` with the results table. Result columns are null for unmatched documents."""
        if self._filter is None:
            joined = self._lookup.join(docs, "left")
        else:
            candidates = self._lookup.join(self._sifted(docs, possible=True), "left")
            joined = candidates.unionByName(
                self._sifted(docs, possible=False), allowMissingColumns=True
            )
        return restore_column_order(docs, joined)

    def _sifted(self, docs: DataFrame, possible: bool) -> DataFrame:
        probed = docs.join(
            broadcast(self._filter), self._filter_word() == col(self._word), "left"
        )
        might_match = (
            col(self._bits)
            .bitwiseAND(self._filter_bits())
            .eqNullSafe(self._filter_bits())
        )
        return probed.where(might_match if possible else ~might_match).drop(
            self._word, self._bits
        )

    def _filter_word(self) -> Column:
        return pmod(xxhash64(*self._lookup.key), lit(self._words))

    def _filter_bits(self) -> Column:
        positions = (
            pmod(xxhash64(*self._lookup.key, lit(seed)), lit(64)).cast("int")
            for seed in (1, 2)
        )
        first_mask, second_mask = (
            call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions
        )
        return first_mask.bitwiseOR(second_mask)


def restore_column_order(original: DataFrame, joined: DataFrame) -> DataFrame:
    """Reorder ``joined`` to put the columns of ``original`` first, since joining by name moves the key to the front."""
    column_names = dict.fromkeys([*original.columns, *joined.columns])
    return joined.select(
        *("`" + name.replace("`", "``") + "`" for name in column_names)
    )

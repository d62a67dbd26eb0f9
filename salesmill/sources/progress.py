"""Checkpoint state for incremental loads, saved outside the store but committed atomically with the data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from salesmill.plans.session import run_concurrently
from salesmill.sources.files import Folder, OwnedFolder
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import read_folders, replace_table


class LoadProgress:
    """Track each run's state tables, such as its offsets and ledger, in a separate directory under ``path``.

    A run writes its state tables first, then appends its rows using the directory name as the load ID. The run is
    committed if and only if the store has that load, so a crash cannot leave the offsets and the data out of sync.
    """

    def __init__(self, store: SalesStore, path: str):
        self.store = store
        self.root = Folder(store.spark, path)

    def latest(self, table: str, schema: StructType | str) -> DataFrame:
        """Read ``table`` from the latest committed run. The result is empty if there is no such run or table."""
        last = next(
            (run for run in reversed(self._runs()) if self.store.has_load(run.name)),
            None,
        )
        return read_folders(
            self.store.spark,
            [last / table] if last and (last / table).exists() else [],
            schema,
        )

    def history(self, table: str, schema: StructType | str) -> DataFrame:
        """Read ``table`` across all committed runs."""
        committed_dirs = [
            run / table for run in self._runs() if self.store.has_load(run.name)
        ]
        return read_folders(self.store.spark, committed_dirs, schema)

    def commit(self, cleaned: DataFrame, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write ``tables`` and append ``cleaned`` as a single run, and return the persisted tables."""
        run = OwnedFolder(self.root, f"run-{len(self._runs()):09d}")
        writes = (
            partial(replace_table, df, (run / name).path) for name, df in tables.items()
        )
        persisted_tables = run_concurrently(self.store.spark, *writes)
        self.store.append(cleaned, run.name)
        return dict(zip(tables, persisted_tables))

    def _runs(self) -> list[Folder]:
        return self.root.subfolders("run-")

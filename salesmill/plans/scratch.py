"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from salesmill.sources.files import Folder, OwnedFolder

_folders_to_release: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "to_release", default=None
)


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It lasts until the application ends or, inside :func:`releasing_scratch`, until that block does.
    """
    folder = OwnedFolder(Folder(spark, _scratch_root(spark)), purpose)
    if (folders := _folders_to_release.get()) is None:
        folder.remove_at_exit()
    else:
        folders.append(folder)
    return folder


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Returned DataFrames must not depend on these folders.
    """
    folders = []
    token = _folders_to_release.set(folders)
    try:
        yield
    finally:
        _folders_to_release.reset(token)
        for folder in folders:
            folder.remove()


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to Parquet and read it back, computing it once and truncating its lineage."""
    spark = table.sparkSession
    path = (scratch_folder(spark, "table") / "rows").path
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_measured(table: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Return the result of :func:`materialize` along with aggregate metrics observed in the same pass."""
    observation = Observation()
    result_df = materialize(
        table.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result_df, observation.get


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmill-"))
    return sc.getCheckpointDir()

"""Persist distinct-count sketches so that rollups can be computed without rescanning the sales."""

from pyspark.sql import DataFrame

from salesmill.operators.sketches import distinct_sketches
from salesmill.plans.session import session_settings
from salesmill.sources.tables import replace_table

# By default Spark falls back to sort-based aggregation at 128 groups per task. Sketches for 4096 groups fit in 128 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096
}


def store_distinct_sketches(sales: DataFrame, sketch_dir: str) -> DataFrame:
    """Overwrite ``sketch_dir`` with the sketches for each month and region, and return the stored table."""
    with session_settings(sales.sparkSession, _SKETCH_AGGREGATION_CONF):
        return replace_table(distinct_sketches(sales), sketch_dir)

"""Apply a Python function to a text column in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from salesmill.plans.names import private_name

_CHUNK_BYTES = 1 << 20


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def iter_chunks(texts: pa.Array, *extra_columns: pa.Array) -> Iterator[list[list]]:
    """Yield the columns as Python lists in chunks of about 1 MB of ``texts``, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield [column[start:end].to_pylist() for column in (texts, *extra_columns)]


def make_text_udf(
    function: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a list of UTF-8 byte strings, and any extra columns, to results.

    The UDF is marked nondeterministic only to stop Spark from evaluating it twice when its result is filtered.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(function(*chunk), arrow_type) for chunk in iter_chunks(*columns)]
        )

    udf = arrow_udf(apply_in_chunks, spark_type).asNondeterministic()
    return lambda text, *extra_columns: udf(encode_utf8(text), *extra_columns)


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` to ``df`` as a top-level column."""
    temp_name = private_name("result")
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def match_pattern(texts: Sequence[bytes], pattern: str) -> list[bool]:
    """Return whether each text contains the ASCII regex ``pattern``. Runs in linear time, much faster than ``re``."""
    return pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), pattern
    ).to_pylist()

"""Helpers for running Python code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Text uses several times more memory as Python objects, so batches are converted in slices.
ROW_BATCH_SIZE = 256


def slice_batches(batches: Iterable[Any]) -> Iterator[Any]:
    """Split Arrow arrays or record batches into slices of at most `ROW_BATCH_SIZE` rows."""
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield batch.slice(start, ROW_BATCH_SIZE)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the record batches as a tuple."""
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def apply_udf(
    function: Callable[..., Any], result_type: str, *inputs: Column
) -> Column:
    """Apply `function` to the input columns row by row, using an Arrow UDF.

    Only the input columns are transferred from the JVM. Array values are passed as NumPy arrays.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            arguments = (column.to_numpy(False).tolist() for column in batch.flatten())
            yield pa.array(list(map(function, *arguments)), arrow_type)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return F.arrow_udf(process_batches, spark_type)(input_struct)

"""Apply vectorised Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtide.llm.shipping import ship_library
from revtide.operators.skew import get_input_bytes

Columns = Mapping[str, pa.Array | np.ndarray | list]

MAX_SLICE_BYTES = 1 << 20
# Default Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20


def repartition_for_parallelism(
    df: DataFrame, task_bytes: int = MAX_SLICE_BYTES
) -> DataFrame:
    """Repartition a file-backed DataFrame whose scan would leave at least half of the cores idle.

    Text processing costs far more than the shuffle. Each task gets at least ``task_bytes``. A
    DataFrame with enough files or row groups is returned unchanged.
    """
    input_bytes = get_input_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // task_bytes
    )
    if (
        2 * (input_bytes // ROW_GROUP_BYTES) > num_tasks
        or not 0 < 2 * len(df.inputFiles()) <= num_tasks
    ):
        return df
    return df.repartition(num_tasks)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``source``.

    Only ``source`` is sent to the Python workers, so column pruning still applies to the others.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_by_size(_get_value_sizes(batch), slice_bytes):
                yield build_record_batch(
                    compute(batch[start:stop]), arrow_schema
                ).to_struct_array()
            release_memory()

    # Mark the UDF nondeterministic, or Spark inlines and re-evaluates it in every filter on its result.
    compute_udf = F.arrow_udf(compute_batches, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    new_columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, compute_udf(source))
        .withColumns(new_columns)
        .drop(result_col)
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges up to ``max_size``; an oversized row gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        limit = max_size + (cumulative_sizes[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, limit, side="right"))
        )
        yield start, stop
        start = stop


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        return lengths * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()

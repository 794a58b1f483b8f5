"""Run NumPy code over documents in slices whose size is independent of the session config."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.core import ragged
from skyledger.llm.core.documents import temp_column_name

Columns = Mapping[str, np.ndarray | pa.Array]

# Intermediate arrays use roughly 50 times as much memory as the input text.
SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 32


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def cut(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each weighing under ``limit`` excluding its last row."""
    starts = np.flatnonzero(
        np.diff(ragged.bounds_from_lengths(weights)[:-1] // limit, prepend=-1)
    )
    return [slice(*pair) for pair in pairwise([*starts.tolist(), len(weights)])]


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Group texts or token id lists into slices of about ``limit`` bytes. No value is split."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return cut(
        sizes.fill_null(0).to_numpy() * np.int64(4 if is_list else 1)
        + _ROW_OVERHEAD_BYTES,
        limit,
    )


def generate_unique_ids() -> Iterator[int]:
    """Generate increasing ids that are unique across the tasks of a stage."""
    first_id = TaskContext.get().partitionId() << 32
    return iter(range(first_id, first_id + (1 << 32)))


def with_computed_columns(
    df: DataFrame,
    source: Column | str,
    compute: Callable[[pa.Array], Columns],
    ddl: str,
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``source``, replacing any with the same name.

    Only ``source`` is sent to the Python worker, and no shuffle is needed.
    """
    schema = arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_bytes(values):
                yield pa.record_batch(
                    compute(values[row_slice]), schema=schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on a new column does not evaluate it twice.
    nondeterministic_udf = compute_udf.asNondeterministic()
    temp_col = temp_column_name(df)
    new_columns = {field: F.col(temp_col)[field] for field in schema.names}
    return (
        df.withColumn(temp_col, nondeterministic_udf(source))
        .withColumns(new_columns)
        .drop(temp_col)
    )

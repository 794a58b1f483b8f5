"""A binary file sink, the counterpart of Spark's read-only ``binaryFile`` source."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame

from skyledger.shipping import register_pickle_by_value
from skyledger.sources import files
from skyledger.workspace import materialize_as_parquet

register_pickle_by_value(__name__)


def write_files(df: DataFrame, file_name_col: Column, output_dir: str) -> DataFrame:
    """Write each row's ``content`` to ``output_dir`` on the executors, and return the rows.

    Each file is written to a temporary path and then renamed to its ``file_name_col`` value,
    replacing any existing file. Task retries and reruns therefore never produce duplicate or
    partial output files. The directory must be on a file system that Arrow supports: a shared
    mount, HDFS, S3, Google Cloud Storage or Azure.
    """
    files.create_directory(df.sparkSession, output_dir)
    output_uri = files.resolve_arrow_uri(df.sparkSession, output_dir)
    columns = df.columns

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        for batch in batches:
            for file_name, content in zip(
                batch.columns[-1].to_pylist(), batch["content"]
            ):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{file_name}")
            yield batch.select(columns)

    files_df = df.select("*", file_name_col.alias("_file_name"))
    return materialize_as_parquet(
        files_df.mapInArrow(write_batches, df.schema), "written-files"
    )

"""Write CSV output partitioned by high-cardinality keys.

On a mounted file system, Hadoop without its native library spawns three ``chmod`` processes per
output file, which takes far longer than the write itself. In that case, tasks write the files directly.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, struct, to_csv
from pyspark.sql.types import IntegralType

from lendspark.sources.filesystem import FileSystem
from lendspark.workspace import distribute_library

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned_csv(
    df: DataFrame, folder: str, keys: Sequence[str], **csv_options: str | bool
) -> None:
    """Write one file per task and key to a new directory. Rows must be sorted by ``keys`` within each task."""
    fs = FileSystem(df.sparkSession, folder)
    local_path = fs.mounted_path(folder)
    has_integer_keys = keys and all(
        isinstance(df.schema[key].dataType, IntegralType) for key in keys
    )
    if not (local_path and has_integer_keys) or fs.names(folder):
        writer = df.write.option("maxRecordsPerFile", 0) if keys else df.write
        writer.options(**csv_options).partitionBy(*keys).csv(folder)
        return

    distribute_library(df.sparkSession)
    data_columns = [name for name in df.columns if name not in keys]
    header = (
        csv_options.get("sep", ",").join(data_columns) + "\n"
        if csv_options.get("header")
        else ""
    )
    path_segments = (
        concat(
            lit(f"{key}="), coalesce(col(key).cast("string"), lit(NULL_PARTITION_VALUE))
        )
        for key in keys
    )
    line = to_csv(
        struct(*data_columns),
        {option: str(value) for option, value in csv_options.items()},
    )
    lines_df = df.select(
        concat_ws("/", *path_segments).alias("subfolder"),
        line.cast("binary").alias("line"),
    )
    sink_df = lines_df.mapInArrow(
        partial(_write_partition_files, local_path, header.encode()), "nothing int"
    )
    sink_df.write.save(format="noop", mode="append")
    fs.create_atomically(f"{folder}/_SUCCESS", "")


def _write_partition_files(
    folder: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file under a hidden temporary name, then rename it to a name that is stable across task retries."""
    file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
    for subdir, chunks in groupby(_iter_partition_chunks(batches), itemgetter(0)):
        partition_dir = Path(folder, subdir)
        partition_dir.mkdir(parents=True, exist_ok=True)
        temp_path = partition_dir / f".{uuid.uuid4().hex}"
        with temp_path.open("xb") as file:
            file.write(header)
            file.writelines(text for _, text in chunks)
        os.replace(temp_path, partition_dir / file_name)
    return iter(())


def _iter_partition_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield (subdirectory, CSV bytes) for each run of consecutive lines in a batch that share a partition."""
    for batch in batches:
        runs = pc.run_end_encode(batch["subfolder"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        chunks = pc.binary_join(lines, pa.scalar(b"\n", batch["line"].type))
        yield from (
            (subdir.as_py(), text.as_py() + b"\n")
            for subdir, text in zip(runs.values, chunks)
        )

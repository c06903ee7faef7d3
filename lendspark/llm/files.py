"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Each task writes to a hidden temporary file and renames it when done, so a retry replaces the whole file.
Only files listed in the folder's manifest are valid. The manifest is a Parquet table that Spark commits last.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lendspark.sources.filesystem import FileSystem
from lendspark.workspace import get_shuffle_partitions

MANIFEST = "manifest"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, raising ``FileExistsError`` if it is not empty."""
    filesystem = FileSystem(spark, folder)
    if filesystem.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.address(folder)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, which is renamed to ``name`` only if the block succeeds."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Distribute a file listing evenly across tasks, since it is too small for Spark to split on its own."""
    return files_df.repartition(get_shuffle_partitions(files_df.sparkSession))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)

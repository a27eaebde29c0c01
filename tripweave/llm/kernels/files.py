"""Direct file I/O from Spark tasks, in a directory shared by all executors."""

from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def make_unique_file_name(file_index: int, extension: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition ID and file index.

    This keeps failed or speculative attempts from corrupting a file. Readers rely on the file list that Spark commits.
    """
    return f"{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid4().hex[:12]}{extension}"


def create_file(directory_uri: str, file_name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, directory = FileSystem.from_uri(directory_uri)
    filesystem.create_dir(directory)
    return filesystem.open_output_stream(
        f"{directory}/{file_name}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)

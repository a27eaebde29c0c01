"""Executor-side file I/O through PyArrow, for shared mounts, HDFS, S3 and GCS."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Self
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tripweave import filesystem
from tripweave.scaling.shipping import ship_package
from tripweave.scaling.sizing import get_shuffle_partitions


@lru_cache(maxsize=64)
def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


@dataclass(frozen=True)
class Folder:
    """A directory accessible from every executor. File paths are relative to it."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Resolve ``path`` as Spark does and return a folder that the session's tasks can use."""
        ship_package(spark)
        return cls(filesystem.absolute_uri(spark, path))

    def _locate(self, path: str) -> tuple[FileSystem, str]:
        fs, root = _resolve_filesystem(self.uri)
        return fs, f"{root}/{path}"

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        fs, full_path = self._locate(path)
        return fs.get_file_info(full_path).size

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, full_path = self._locate(path)
        return fs.open_input_file(full_path)

    def read(self, path: str) -> bytes:
        """Return the full content of a file."""
        with self.open(path) as file:
            return file.read()

    def holds(self, path: str, content: bytes) -> bool:
        """Return whether the file exists with exactly this content."""
        return self.size(path) == len(content) and self.read(path) == content

    def write(self, path: str, content: bytes) -> None:
        """Write a file into an existing directory. Not atomic: readers may see a partial file."""
        fs, full_path = self._locate(path)
        with fs.open_output_stream(full_path, compression=None) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, replacing any existing file. Readers never see a partial file."""
        fs, target_path = self._locate(target)
        fs.create_dir(target_path.rpartition("/")[0])
        fs.move(self._locate(source)[1], target_path)

    def put(self, path: str, content: bytes) -> None:
        """Write to a hidden temporary file unique to this attempt, then rename it to ``path``."""
        fs, full_path = self._locate(path)
        parent_dir = full_path.rpartition("/")[0]
        fs.create_dir(parent_dir)
        with fs.open_output_stream(
            temp_path := f"{parent_dir}/.{uuid4().hex}.part", compression=None
        ) as stream:
            stream.write(content)
        fs.move(temp_path, full_path)


def write_files(files_df: DataFrame, folder: Folder, catalogue_path: str) -> None:
    """Write each row's ``value`` to its ``path``, and save all columns except ``value`` to a Parquet catalogue.

    Tasks commit their own files, so the Spark driver neither renames nor lists them. Retries are idempotent:
    they replace whole files with identical content.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, value in zip(batch["path"].to_pylist(), batch["value"]):
                folder.put(path, value.as_buffer().to_pybytes())
            yield batch.drop_columns("value")

    files_df.mapInArrow(write_batches, files_df.drop("value").schema).write.parquet(
        catalogue_path
    )


def read_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Add a ``body`` column with the text of the file at each row's ``path``. Each task loads one file at a time."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                yield batch.slice(row_index, 1).append_column(
                    "body", pa.array([folder.read(path)], pa.string())
                )

    repartitioned_df = files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "path"
    )
    return repartitioned_df.mapInArrow(
        read_batches, f"{files_df.schema.toDDL()}, body string"
    )

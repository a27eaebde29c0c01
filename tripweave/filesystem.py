"""Helpers for listing folders and reading and writing small metadata files through the Hadoop FileSystem API."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return :func:`absolute_uri` without percent-encoding, which is the form Spark expects."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files Spark would read: the path itself if it is a file, otherwise its non-hidden children."""
    if is_file(spark, path):
        return [path]
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return [
        f"{path}/{name}"
        for name in list_names(spark, path)
        if not name.startswith(("_", "."))
    ]


def read_head_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first ``size`` bytes of a file, decompressing it if its extension matches a compression codec."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    stream = fs.open(hadoop_path)
    try:
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a small new file using :func:`write_bytes`."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file via a temporary file and a rename, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, pending_path = _resolve_hadoop_path(spark, f"{path}.pending")
    stream = fs.create(pending_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(pending_path, hadoop_path):
        raise OSError(f"could not create {path}")


def reserve_new_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Return a cleanup callback for a folder the caller is about to create. Raise if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    return lambda: fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit, and return a callback that deletes it earlier.

    Raises ``OSError`` if the path already exists, so only folders created by this function are ever deleted.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup

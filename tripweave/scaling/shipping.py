"""Distribute this package to the executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tripweave import filesystem
from tripweave.scaling.scratch import get_shared_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's sources and distribute them to the executors, once per application.

    Does nothing if the package runs from an archive, which ``--py-files`` has already distributed.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        staging_dir = f"{get_shared_dir(spark)}/tripweave-{uuid4().hex}"
        filesystem.make_temporary_folder(spark, staging_dir)
        filesystem.write_bytes(
            spark, f"{staging_dir}/tripweave-sources.zip", zip_buffer.getvalue()
        )
        spark.sparkContext.addPyFile(
            filesystem.absolute_uri(spark, f"{staging_dir}/tripweave-sources.zip")
        )
        _shipped_contexts.add(spark.sparkContext)

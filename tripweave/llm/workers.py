"""Configure a Spark session's Python workers for text processing."""

from pyspark.sql import SparkSession

from tripweave.scaling.shipping import ship_package

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and set a small Arrow batch size unless one is already configured.

    Each task holds several off-heap copies of a batch, and text batches always reach Spark's default size limit.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")

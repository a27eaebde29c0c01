"""Helpers for reading corpus tables and resolving the tokenizer path."""

import os

from pyspark.sql import DataFrame, SparkSession

from tripweave.scaling.sizing import repartition_if_small

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` using its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_small_table(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file-backed text table if it has too few files and bytes to use every core."""
    has_few_files = (
        len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_if_small(df, key) if has_few_files else df


def resolve_tokenizer_path(tokenizer_file: str | None) -> str:
    """Return ``tokenizer_file``, falling back to the default tokenizer in ``TOKENIZER_DIR``."""
    return tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )

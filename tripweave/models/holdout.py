"""Deterministic train/test split that is reproducible across runs and clusters."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

HOLDOUT_MODULUS = 5


def is_held_out(id_col: str) -> Column:
    """Return whether an id is in the holdout set: one in five ids, selected by the CRC-32 of their UTF-8 bytes."""
    return crc32(col(id_col).cast("binary")) % HOLDOUT_MODULUS == 0

"""Prepare fitted models for serialisation to executors."""

from pyspark.ml import Model
from pyspark.sql import SparkSession

from tripweave.scaling.scratch import create_scratch_dir


def strip_training_summary[M: Model](spark: SparkSession, model: M) -> M:
    """Save and reload the model to drop its training summary.

    A classifier's summary references the Spark session. Once the session has observed metrics, as happens during
    extraction, it is no longer serialisable and scoring with the model would fail.
    """
    path = f"{create_scratch_dir(spark)}/model"
    model.write().session(spark).save(path)
    return type(model).read().session(spark).load(path)

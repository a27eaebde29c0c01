"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Every stage except the last returns a subset of its input rows with the schema unchanged, including any extra
columns, regardless of their names. All stages accept empty input.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripweave.llm import decontamination, mixing, quality, simhash, token_files
from tripweave.llm.tables import (
    repartition_small_table,
    read_table,
    resolve_tokenizer_path,
)
from tripweave.scaling.scratch import materialize_and_release, create_scratch_dir

MAX_SOURCE_SHARE = 0.05


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or dissimilar to those labelled as high quality.

    Null and empty texts are dropped, and long texts are scored without truncation. Duplicate rows are kept or dropped
    together. The score threshold is inclusive.
    """
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(
        repartition_small_table(docs, "doc_id"),
        quality.fit_log_ratios(trusted_docs, docs),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates, ordering null IDs last.

    Null and empty texts form one group, and long texts are hashed without truncation. Duplicate rows are reduced
    to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark item.

    Null and empty texts are kept, and long texts are searched without truncation. Duplicate rows are kept or dropped
    together.
    """
    benchmark_items = decontamination.split_questions_and_answers(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] | None = None,
    epochs: int = 1,
    max_share: float = MAX_SOURCE_SHARE,
) -> DataFrame:
    """Sample the sources at their target ``weights`` until one of them completes ``epochs`` passes.

    Sources missing from ``weights`` are dropped. If ``weights`` is omitted, each source is weighted by its size, capped
    at ``max_share`` of the total (1 keeps every row), and null counts as a source. Text content is ignored, duplicate
    rows are counted separately, and ties are broken by hash.
    """
    target_weights = (
        mixing.compute_capped_weights(docs, max_share)
        if weights is None
        else mixing.assign_target_weights(docs, weights)
    )
    return mixing.mix_sources(docs, target_weights, epochs=epochs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row's token IDs with sources interleaved, and return checksums computed from the written files.

    Null and empty texts produce only the end-of-document token, and long texts are encoded without truncation.
    Duplicate rows are all written, and rows in the same slot are ordered by hash.
    """
    path = output_dir or create_scratch_dir(spark)
    interleaved_docs = mixing.interleave_sources(
        docs.select("doc_id", "source", "text")
    )
    token_files.write_tokens(
        interleaved_docs, path, resolve_tokenizer_path(None), order=["stretch", "slot"]
    )
    return token_files.compute_token_checksums(spark, path)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_test_items),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] | None = None,
    epochs: int = 1,
    max_share: float = MAX_SOURCE_SHARE,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Token files are written to ``output_dir``, or by default to a scratch directory that lasts only as long as the
    application. The remaining options are passed to :func:`mix_sources`.
    """
    *filter_stages, (_, write_stage) = STAGES
    stage_kwargs = {
        mix_sources: {"weights": weights, "epochs": epochs, "max_share": max_share}
    }
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize_and_release(
            stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
        )
    return write_stage(spark, docs, sf_dir, output_dir)

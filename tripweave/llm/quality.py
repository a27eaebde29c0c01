"""Filter documents by how closely they resemble a trusted collection rather than the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). Instead of resampling, each document's log-likelihood
ratio per n-gram is compared with a fixed threshold, so the selection is deterministic.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, struct, xxhash64

from tripweave.llm.kernels.arrays import mix64, window_hashes
from tripweave.llm.kernels.texts import IS_WORD_BYTE, PackedTexts, iter_text_chunks
from tripweave.llm.rows import map_texts, text_bytes, merge_result_columns
from tripweave.llm.workers import prepare_workers

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# A token is a run of punctuation (kind 2) or a run of other visible characters (kind 1).
_TOKEN_KINDS = IS_WORD_BYTE.astype(np.uint8) + np.isin(
    np.arange(256), list(string.punctuation.encode())
)
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _COUNT_COLUMNS), "score double"]
)


def _ngram_buckets(column: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    texts = PackedTexts.of(column)
    starts, ends, bounds = texts.tokens(_TOKEN_KINDS.take(texts.data))
    token_hashes = texts.hashes(starts, ends)
    row_ids = np.repeat(np.arange(len(column)), np.diff(bounds))
    same_row = row_ids[1:] == row_ids[:-1]
    ngram_hashes = np.concatenate(
        [mix64(token_hashes), window_hashes(token_hashes, 2)[same_row]]
    )
    return np.concatenate([row_ids, row_ids[1:][same_row]]), (
        (ngram_hashes >> 32) * n_buckets >> 32
    ).view(np.int64)


def count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents, pre-aggregating within each partition."""
    prepare_workers(documents.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(0)):
                totals += np.bincount(
                    _ngram_buckets(chunk, buckets)[1], minlength=buckets
                )
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "total": totals[nonzero_buckets]}
        )

    partial_counts = documents.select(text_bytes()).mapInArrow(
        count_partition, "bucket bigint, total bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["total"].to_numpy(), buckets
    )


def select_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 1_000_000
) -> DataFrame:
    """Return the documents labelled with ``quality`` 1 and not ``toxic`` 1.

    At most ``max_documents`` labels are used, sampled by a hash of their id, to bound the broadcast size.
    """
    trusted_ids = labels.where(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id")).limit(max_documents)
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, buckets: int = 1 << 14, prior: float = 4.0
) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in ``trusted`` to its probability in the whole ``corpus``.

    Both multinomials are smoothed towards the uniform distribution in the same proportion, equivalent to ``prior``
    pseudocounts per bucket in ``trusted``. Rare buckets therefore have little influence, and all ratios are 0 if
    either DataFrame has no text.
    """
    target_counts = count_ngrams(trusted, buckets)
    raw_counts = count_ngrams(corpus, buckets)
    if not raw_counts.any():
        return np.zeros(buckets)
    return np.log(
        (target_counts + prior)
        / (raw_counts * (target_counts.sum() / raw_counts.sum()) + prior)
    )


def _count_repeated_words(words: Sequence[bytes]) -> int:
    windows = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    occurrences = Counter(windows)
    starts = [start for start, window in enumerate(windows) if occurrences[window] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _compute_base_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def score_quality(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float = -0.3
) -> DataFrame:
    """Add text counts, a quality ``score`` and the ``base_failed`` and ``kept`` flags to every document.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``SYMBOLS``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a window of
    ``REPEAT_WINDOW`` words that occurs more than once). A text fails the base rules if it has fewer than ``MIN_WORDS``
    words or more than ``MAX_REPEAT_PERCENT`` percent repeated words. Otherwise it is kept if ``score``, the mean of
    ``log_ratios`` over its n-grams, is at least ``threshold``. The default is slightly below 0 because a typical
    text in a mostly clean corpus scores about 0.

    A null or empty text has counts and score 0 and fails the base rules. Texts are never truncated and each row
    is scored independently, so identical rows get identical results. Other columns are preserved, and empty
    input returns an empty result.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_base_counts(text) for text in texts.to_pylist()], np.int64
        ).reshape(-1, len(_COUNT_COLUMNS))
        row_ids, buckets = _ngram_buckets(texts, len(model.value))
        ngram_counts = np.bincount(row_ids, minlength=len(texts))
        scores = np.bincount(row_ids, model.value[buckets], len(texts)) / np.maximum(
            ngram_counts, 1
        )
        return pa.StructArray.from_arrays(
            [*counts.T, scores], [*_COUNT_COLUMNS, "score"]
        )

    # The generator prevents pushdown of later filters on the flags, which would evaluate the UDF twice.
    metrics = inline(
        array(map_texts(spark, text_bytes(), compute_metrics, _METRICS_SCHEMA))
    )
    scored = documents.select(struct("*").alias("row"), metrics)
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flagged = scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (col("score") >= threshold)}
    )
    return merge_result_columns(
        flagged, *_COUNT_COLUMNS, "base_failed", "kept", "score"
    )


def filter_by_quality(
    documents: DataFrame, log_ratios: np.ndarray, **options: float
) -> DataFrame:
    """Return the documents that :func:`score_quality` flags as ``kept``, with the input schema."""
    packed = documents.select("text", struct("*").alias("document"))
    return (
        score_quality(packed, log_ratios, **options).where("kept").select("document.*")
    )

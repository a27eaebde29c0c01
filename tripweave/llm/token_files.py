"""Read and write compressed token files with random access to individual documents.

Files use the Zstandard seekable format. Each document is one frame of little-endian unsigned token ids, 16-bit
if the vocabulary fits and 32-bit otherwise. A final frame stores the document ids as a JSON array, and the
trailing seek table stores each frame's sizes and checksum. A Parquet catalogue lists the files in order.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    exists,
    from_json,
    lit,
    substring,
    xxhash64,
)

from tripweave import filesystem
from tripweave.llm.kernels.arrays import lengths_to_offsets
from tripweave.llm.kernels.files import create_file, make_unique_file_name, open_file
from tripweave.llm.kernels.seekable_zstd import FrameReader, FrameWriter
from tripweave.llm.kernels.texts import PackedTexts, iter_text_chunks
from tripweave.llm.kernels.token_encoder import TokenEncoder
from tripweave.llm.rows import sanitize_utf8
from tripweave.llm.workers import prepare_workers
from tripweave.scaling.ordering import scan_in_slices, running_total
from tripweave.scaling.scratch import materialize_and_release
from tripweave.scaling.sizing import get_shuffle_partitions
from tripweave.sources.versions import get_current_version, publish

_ENCODE_BATCH_BYTES = 2 << 20
_FILES_SCHEMA = "file string, min_doc_id bigint, max_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _write_file(
    folder: str,
    name: str,
    documents: Iterator[tuple[int | None, bytes]],
    bytes_per_token: int,
    file_tokens: int,
) -> pa.RecordBatch:
    """Write documents to one file until it reaches ``file_tokens``, and return its catalogue row."""
    doc_ids, n_tokens = [], 0
    with create_file(folder, name) as stream:
        writer = FrameWriter(stream)
        for doc_id, token_bytes in documents:
            writer.add(token_bytes)
            doc_ids.append(doc_id)
            n_tokens += len(token_bytes) // bytes_per_token
            if n_tokens >= file_tokens:
                break
        writer.add(json.dumps(doc_ids).encode())
        writer.finish()
    min_doc_id, max_doc_id = pc.min_max(pa.array(doc_ids, pa.int64())).as_py().values()
    stats = {
        "min_doc_id": min_doc_id,
        "max_doc_id": max_doc_id,
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }
    return pa.record_batch(
        {"file": [name]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    *,
    order: Column | str | Sequence[Column | str] = "doc_id",
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and publish the ids in ascending ``order``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to be readable on the driver. ``path`` must be
    accessible to all executors. A file is closed after the document that brings it to ``file_tokens``. Input that
    is already range-partitioned by the first column of ``order`` is not shuffled.

    Null or empty text produces only ``end_id``. Duplicate rows are all written, ties are broken by a hash of the
    text, and nulls sort first. Other columns are ignored. Empty input produces an empty catalogue.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    encoder = TokenEncoder(tokenizer_file)
    if not 0 <= end_id < encoder.id_count:
        raise ValueError(f"end_id must be between 0 and {encoder.id_count - 1}")
    end_token = np.array([end_id], encoder.id_type).tobytes()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            encoded = map(
                broadcast_encoder.value.encode,
                iter_text_chunks(batch["text"], _ENCODE_BATCH_BYTES),
            )
            yield from zip(
                batch["doc_id"].to_pylist(),
                (
                    token_bytes + end_token
                    for token_bytes in chain.from_iterable(encoded)
                ),
            )

    with publish(spark, path, id_type=encoder.id_type.str, end_id=end_id) as version:
        folder = filesystem.absolute_uri(spark, f"{version.folder}/tokens")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = encode_batches(batches)
            for file_index, first_doc in enumerate(encoded):
                yield _write_file(
                    folder,
                    make_unique_file_name(file_index, ".zst"),
                    chain([first_doc], encoded),
                    len(end_token),
                    file_tokens,
                )

        sort_keys = [order] if isinstance(order, Column | str) else order
        sort_cols = [f"place_{i}" for i in range(len(sort_keys))]
        keyed_df = documents.select(
            col("doc_id").cast("long"), "text", *sort_keys
        ).toDF("doc_id", "text", *sort_cols)
        sorted_df = keyed_df.orderBy(*sort_cols, xxhash64("text")).select(
            "doc_id", sanitize_utf8().alias("text")
        )
        files = materialize_and_release(
            sorted_df.mapInArrow(write_partition, _FILES_SCHEMA).withColumn(
                "version", lit(version.number)
            )
        )
        cumulative_df = scan_in_slices(
            files,
            ["version"],
            ["file"],
            substring("file", 1, 5),
            through=running_total("n_tokens"),
        )
        catalogue = cumulative_df.select(
            *files.columns, (col("through") - col("n_tokens")).alias("start")
        )
        catalogue.write.parquet(f"{version.folder}/catalogue")


def _read_file(
    uri: str, start: int, id_type: np.dtype, requested_ids: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    with open_file(uri) as file:
        reader = FrameReader(file)
        ((_, (doc_ids_json,)),) = reader.read(np.array([len(reader.sizes) - 1]))
        doc_ids = pa.array(json.loads(doc_ids_json), pa.int64())
        n_tokens = reader.sizes[:-1].astype(np.int64) // id_type.itemsize
        starts = start + lengths_to_offsets(n_tokens)
        frame_idx = (
            np.arange(len(doc_ids))
            if requested_ids is None
            else np.flatnonzero(pc.is_in(doc_ids, requested_ids))
        )
        for batch_idx, frames in reader.read(frame_idx):
            token_ids = np.frombuffer(b"".join(frames), id_type).astype("<u4")
            doc_tokens = PackedTexts(
                token_ids.view(np.uint8),
                token_ids.itemsize * lengths_to_offsets(n_tokens[batch_idx]),
            ).to_arrow()
            columns = [
                doc_ids.take(batch_idx),
                starts[batch_idx],
                n_tokens[batch_idx],
                doc_tokens.cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids`` without decompressing any others.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. Unknown document ids are ignored. A checksum mismatch fails the read.
    """
    prepare_workers(spark)
    version = get_current_version(spark, path)
    folder = filesystem.absolute_uri(spark, f"{version.folder}/tokens")
    id_type = np.dtype(version.manifest["id_type"])
    files = spark.read.schema(f"{_FILES_SCHEMA}, start bigint").parquet(
        f"{version.folder}/catalogue"
    )
    requested_ids = None if doc_ids is None else pa.array(list(doc_ids), pa.int64())
    if requested_ids is not None:
        requested_ids_col = from_json(
            lit(json.dumps(requested_ids.to_pylist())), "array<bigint>"
        )
        files = files.where(
            exists(
                requested_ids_col,
                lambda doc_id: doc_id.between(col("min_doc_id"), col("max_doc_id")),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(
                f"{folder}/{row['file']}", row["start"], id_type, requested_ids
            )

    return (
        files.select("file", "start")
        .repartition(get_shuffle_partitions(spark), "file")
        .mapInArrow(read_partition, _DOCUMENTS_SCHEMA)
    )


def compute_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return :func:`read_tokens` rows with ``ids`` replaced by ``ids_crc32``, for validating the full output."""
    return read_tokens(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")

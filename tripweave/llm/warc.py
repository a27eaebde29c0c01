"""Write pages as WARC archives and read archives in parallel without an index.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so the reader
validates the chain of record boundaries. Each split lists its candidate records along with the offset where the
next record would start, and only candidates reachable from the start of the file are valid. Pointer jumping
finds them, first within each split and then across a file's splits in a logarithmic number of join passes.
"""

from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripweave import filesystem
from tripweave.llm.kernels.arrays import search_sorted_keys, find_roots
from tripweave.llm.kernels.files import create_file, make_unique_file_name, open_file
from tripweave.llm.kernels.warc_records import (
    MAX_HEADER_BYTES,
    ArchiveSplit,
    format_record,
    parse_record,
)
from tripweave.llm.rows import text_bytes
from tripweave.llm.workers import prepare_workers
from tripweave.scaling.joins import unskewed_join, lookup_join
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_shuffle_partitions
from tripweave.sources.versions import get_current_version, publish

MAX_URI_BYTES = MAX_HEADER_BYTES // 2

# Standard WARC profile for a revisit record whose payload is unchanged.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CANDIDATES_SCHEMA = "uri string, size bigint, split bigint, offsets array<bigint>, successors array<bigint>, exits array<bigint>"
_RECORDS_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _target_uri(url: bytes) -> str:
    uri = quote(url, safe=punctuation)
    return (
        uri
        if len(uri) <= MAX_URI_BYTES
        else f"{uri[:MAX_URI_BYTES]}#sha1={sha1(url).hexdigest()}"
    )


def _format_page_record(page: dict, date: str, compressed: bool) -> bytes:
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"] or b"about:blank"),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        fields, http_header % page["length"] + page["payload"], compressed
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload; revisits get an empty one and the id of the ``original`` page that stores it."""
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        text_bytes("html").alias("payload"),
        octet_length(text_bytes("html")).alias("length"),
        F.sha1(text_bytes("html")).alias("digest"),
    )
    by_digest = payloads.where(col("length") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page_id").alias("holder"), count("*").alias("copies")
    ).where(col("copies") > 1)
    joined_df = lookup_join(
        payloads,
        materialize(duplicates.drop("copies")),
        ["digest"],
        "left",
        spread_by=["page_id"],
    )
    original_id = when(~col("holder").eqNullSafe(col("page_id")), col("holder"))
    payload = when(original_id.isNull(), col("payload")).otherwise(lit(b""))
    return joined_df.withColumns({"original": original_id, "payload": payload}).drop(
        "holder"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    *,
    min_revisit_bytes: int = 1000,
    compressed: bool = True,
    file_bytes: int = 1 << 30,
) -> None:
    """Publish one WARC record per page, with capture time ``date``, to a path accessible to all executors.

    The payload is the full ``html`` in UTF-8, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is stored as a response and the others as
    revisits of it. A file is closed after the record that brings it to ``file_bytes``.

    Duplicate rows each produce a record, and null ids sort first. Characters that are invalid in a URI are
    percent-encoded, and a missing ``url`` becomes ``about:blank``. Because readers limit header size, a URI longer
    than ``MAX_URI_BYTES`` is truncated and suffixed with ``#sha1=`` and the digest of the full ``url``. Other
    columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    with publish(spark, path) as version:
        folder = filesystem.absolute_uri(spark, f"{version.folder}/archives")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                _format_page_record(page, date, compressed)
                for page in _iter_rows(batches)
            )
            for file_index, first_record in enumerate(records):
                name = make_unique_file_name(
                    file_index, ".warc.gz" if compressed else ".warc"
                )
                size = 0
                with create_file(folder, name) as stream:
                    for record in chain([first_record], records):
                        size += stream.write(record)
                        if size >= file_bytes:
                            break
                yield pa.record_batch({"file": [name], "size": [size]})

        files = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            write_partition, "file string, size bigint"
        )
        files.write.parquet(f"{version.folder}/catalogue")


def list_published_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``uri`` and ``size`` of each file in the latest version published by :func:`write_warc`."""
    folder = get_current_version(spark, path).folder
    files = spark.read.schema("file string, size bigint").parquet(f"{folder}/catalogue")
    uri = concat(lit(f"{filesystem.absolute_uri(spark, folder)}/archives/"), "file")
    return files.select(uri.alias("uri"), "size")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``uri`` and ``size`` of each external archive matching a path or glob pattern."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(
        col("_metadata.file_path").alias("uri"), col("length").alias("size")
    )


def _open_split(file: pa.NativeFile, row: dict, split_bytes: int) -> ArchiveSplit:
    return ArchiveSplit(
        file,
        row["split"] * split_bytes,
        (row["split"] + 1) * split_bytes,
        row["uri"].endswith(".gz"),
    )


def _scan_split(row: dict, split_bytes: int) -> pa.RecordBatch:
    """Return a split's candidates, each with its successor and *exit*: where its chain leaves the split or breaks."""
    with open_file(row["uri"]) as file:
        offsets, successors = np.fromiter(
            _open_split(file, row, split_bytes).candidates(), (np.int64, 2)
        ).T
    next_idx = np.arange(len(offsets))
    linked_idx, successor_idx = search_sorted_keys(offsets, successors)
    next_idx[linked_idx] = successor_idx
    array_columns = {
        "offsets": offsets,
        "successors": successors,
        "exits": successors[find_roots(next_idx)],
    }
    return pa.record_batch(
        {name: [value] for name, value in (row | array_columns).items()}
    )


def _entries(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return each ``uri`` and ``offset`` where a file's valid record chain starts, enters a later split, or ends."""
    edges = candidates.select("uri", inline(arrays_zip("offsets", "exits"))).toDF(
        "uri", "offset", "exit"
    )
    starts = candidates.where(col("split") == 0).select(
        "uri", lit(0).cast("long").alias("offset")
    )
    reachable = starts.union(edges.where(col("offset") == 0).select("uri", "exit"))
    join_keys = ["uri", "offset"]
    # A chain can only enter a split at another split's exit, so most candidates can be pruned before the joins.
    edges = unskewed_join(
        edges, edges.select("uri", col("exit").alias("offset")), join_keys, "left_semi"
    )
    # Loop invariant: ``reachable`` holds each chain's first ``stride + 1`` offsets, and an edge advances by ``stride``.
    stride = 1
    while stride + 1 < max_splits:
        edges = materialize(edges)
        reachable = materialize(
            reachable.union(
                unskewed_join(edges, reachable, join_keys, "left_semi").select(
                    "uri", "exit"
                )
            )
        )
        two_hop_edges = unskewed_join(
            edges, edges.toDF("uri", "exit", "further"), ["uri", "exit"]
        )
        edges = two_hop_edges.select("uri", "offset", col("further").alias("exit"))
        stride = 2 * stride
    return reachable


def _build_record_row(
    uri: str, offset: int, fields: dict[str, str], block: bytes
) -> tuple:
    is_http = fields.get("content-type", "").startswith("application/http")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    page_id = fields.get("warc-page-id")
    return (
        uri,
        offset,
        *map(
            fields.get,
            (
                "warc-record-id",
                "warc-type",
                "warc-refers-to",
                "warc-date",
                "warc-target-uri",
            ),
        ),
        int(page_id) if page_id else None,
        (
            b32decode(digest, casefold=True).hex()
            if algorithm == "sha1" and len(digest) == 32
            else None
        ),
        block.partition(b"\r\n\r\n")[2] if is_http else block,
    )


def _read_split(row: dict, split_bytes: int, strict: bool) -> Iterator[tuple]:
    """Yield a split's records, starting at its validated ``entry`` offset."""
    uri, offset = row["uri"], row["entry"]
    successors = dict(zip(row["offsets"], row["successors"]))
    with open_file(uri) as file:
        split = _open_split(file, row, split_bytes)
        while successor := successors.get(offset):
            yield _build_record_row(
                uri,
                offset,
                *parse_record(
                    split.read(offset, successor - offset), uri.endswith(".gz")
                ),
            )
            offset = successor
    if strict and offset < min((row["split"] + 1) * split_bytes, row["size"]):
        raise OSError(f"{uri} has no whole record at byte {offset}")


def read_warc(
    archives: DataFrame, *, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from ``archives`` (``uri``, ``size``) in splits of ``split_bytes``.

    ``.gz`` files must contain one gzip member per record. Each row has the record's ``uri`` and ``offset``, its
    main header fields, the ``stated_digest`` in hex, and the ``payload`` without its HTTP header. A record may
    span multiple splits. If the record chain breaks before the end of a file, the read fails in ``strict`` mode
    and otherwise returns the records before the break. Empty files produce no rows, and other columns are ignored.
    """
    spark = archives.sparkSession
    prepare_workers(spark)
    files = archives.where(col("size") > 0).select(
        "uri", "size", ceil(col("size") / split_bytes).alias("splits")
    )
    total_splits, max_splits = files.agg(F.sum("splits"), F.max("splits")).first()
    num_partitions = min(2 * (total_splits or 1), get_shuffle_partitions(spark))
    splits = files.select(
        "uri", "size", explode(sequence(lit(0), col("splits") - 1)).alias("split")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_split(row, split_bytes) for row in _iter_rows(batches))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    _read_split(row, split_bytes, strict), pa.struct(_RECORDS_SCHEMA)
                )
            )

    candidates = materialize(
        splits.repartition(num_partitions, "uri", "split")
        .distinct()
        .mapInArrow(scan_partition, _CANDIDATES_SCHEMA)
    )
    reachable = _entries(candidates, max_splits or 0)
    split_index = expr(f"offset DIV {split_bytes}").alias("split")
    entry_offsets = reachable.groupBy("uri", split_index).agg(
        F.min("offset").alias("entry")
    )
    reachable_splits = unskewed_join(
        candidates.drop("exits"), entry_offsets, ["uri", "split"]
    )
    return reachable_splits.repartition(num_partitions, "uri", "split").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, **metrics: Column) -> DataFrame:
    """Return the response and revisit ``records``, replacing ``payload`` with ``metrics`` of the full payload.

    Each metric is a column expression over ``payload``, or that column itself. A revisit inherits the metrics of
    the response it references, and that response's ``page_id`` as ``refers_to``; all are null if it is missing.
    """
    captures = records.where(col("record_type").isin("response", "revisit"))
    metrics_struct = struct(*(metric.alias(name) for name, metric in metrics.items()))
    metrics_df = materialize(captures.withColumn("own", metrics_struct).drop("payload"))
    is_response = col("record_type") == "response"
    responses = (
        metrics_df.where(is_response)
        .select("record_id", "page_id", "own")
        .dropDuplicates(["record_id"])
    )
    revisits = lookup_join(
        metrics_df.where(~is_response).drop("own"),
        responses.toDF("refers_to_record", "refers_to", "own"),
        ["refers_to_record"],
        "left",
    )
    return (
        metrics_df.where(is_response)
        .unionByName(revisits, allowMissingColumns=True)
        .select("*", "own.*")
        .drop("own")
    )

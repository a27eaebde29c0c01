"""WARC round-trip tests, using synthetic payloads that embed whole records to create false record boundaries."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, sha1

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs, warc
from tripweave.llm.statements import ARCHIVED_PAGES_SQL

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def expected_captures(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, text in rows
                if text == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and canonical_id != page_id
        yield page_id, payload, "revisit" if is_revisit else "response", (
            canonical_id if is_revisit else None
        )


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trip_with_revisits(as_if_large, tmp_path, compressed):
    embedded_records = (make_warc_record("quoted", b"not a page") * 30).decode()
    texts = [
        None,
        "",
        *["é" * 500] * 2,
        *["x" * 999] * 2,
        *[embedded_records] * 3,
        generate_text(random.Random(7), 9000),
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        rows[3],
        rows[6],
        (None, None, embedded_records),
        (20, "http://example.org/a b\r\nWARC-Type: x", "\r\n\r\nbody"),
    ]
    pages_df = with_conflicting_columns(create_df(as_if_large, rows, PAGES_SCHEMA))
    warc.write_warc(pages_df, str(tmp_path), compressed=compressed, file_bytes=9000)
    records_df = warc.read_warc(
        warc.list_published_archives(as_if_large, str(tmp_path)), split_bytes=1500
    )
    resolved_df = warc.resolve_revisits(records_df, body=col("payload"))
    assert to_sorted_rows(
        resolved_df.select("page_id", "body", "record_type", "refers_to")
    ) == to_sorted_rows(expected_captures(rows))
    assert resolved_df.where(sha1("body") != col("stated_digest")).isEmpty()
    assert (
        resolved_df.where("page_id = 20").first().url
        == "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    )


@pytest.mark.parametrize("split_bytes", [97, 2500, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    def to_gzip_member(data):
        return gzip.compress(data, compresslevel=0)

    # The last embedded record in a block ends at the same offset as its enclosing record,
    # so following it leads back to the real record boundaries.
    embedded_record = make_warc_record("quoted", b"?" * 40)
    blocks = [
        (
            embedded_record * (i % 4)
            + to_gzip_member(embedded_record) * (i % 3)
            + embedded_record
        )[:-4]
        for i in range(14)
    ]
    records = [make_warc_record(f"true{i}", block) for i, block in enumerate(blocks)]
    (tmp_path / "plain one.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(to_gzip_member, records)))
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = warc.read_warc(
        warc.list_archives(spark, str(tmp_path)), split_bytes=split_bytes
    )
    expected = [(f"true{i}", block) for i, block in enumerate(blocks)]
    assert to_sorted_rows(records_df.select("record_id", "payload")) == to_sorted_rows(
        expected * 2
    )


def test_truncated_record_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("a", b"1")
        + make_warc_record("b", b"2" * 300)[:-50]
        + make_warc_record("c", b"3")
    )
    archives = warc.list_archives(spark, str(tmp_path))
    with pytest.raises(PythonException, match="no whole record"):
        warc.read_warc(archives, split_bytes=100).collect()
    assert to_sorted_rows(
        warc.read_warc(archives, split_bytes=100, strict=False).select("record_id")
    ) == [("a",)]


def test_oversized_url_is_truncated_with_hash_suffix(spark, tmp_path):
    url = "http://example.org/" + "x" * 3_000_000
    warc.write_warc(create_df(spark, [(1, url, "body")], PAGES_SCHEMA), str(tmp_path))
    (row,) = warc.read_warc(
        warc.list_published_archives(spark, str(tmp_path))
    ).collect()
    assert (
        row.url
        == f"{url[: warc.MAX_URI_BYTES]}#sha1={hashlib.sha1(url.encode()).hexdigest()}"
    )
    assert row.payload == b"body"


def test_round_trip_with_empty_table(spark, tmp_path):
    warc.write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    records_df = warc.read_warc(warc.list_published_archives(spark, str(tmp_path)))
    assert warc.resolve_revisits(records_df, body=col("payload")).collect() == []


def test_archive_job_lists_every_archived_page(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    assert (
        to_sorted_rows(jobs.archive_pages(spark, tables_dir))
        == run_reference_query(ARCHIVED_PAGES_SQL, tables_dir, "pages")
        == to_sorted_rows(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *rest)
            for page_id, payload, *rest in expected_captures(
                [tuple(row.values()) for row in read_rows(tables_dir, "pages")]
            )
        )
    )

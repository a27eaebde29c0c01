"""Test token files against per-document tokenization and a standard Zstandard decoder."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs
from tripweave.llm.kernels.seekable_zstd import CorruptFileError, FrameReader
from tripweave.llm.kernels.token_encoder import TokenEncoder
from tripweave.llm.tables import resolve_tokenizer_path
from tripweave.llm.token_files import read_tokens, write_tokens


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(None))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def test_round_trip_is_ordered_by_doc_id(spark, encode, tmp_path):
    rows = [
        *make_edge_case_documents(),
        (9, generate_text(random.Random(6), 80_000)),
        (10, "x" * 50_000),
    ]
    output_dir = str(tmp_path / "with space")
    write_tokens(
        with_conflicting_columns(create_df(spark, rows)),
        output_dir,
        resolve_tokenizer_path(None),
        file_tokens=2000,
    )
    actual = read_tokens(spark, output_dir).orderBy("start").collect()
    assert to_sorted_rows((row.doc_id, row.ids) for row in actual) == to_sorted_rows(
        (key, encode(text)) for key, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) // 4 for row in actual)
    )


def test_reader_decompresses_only_requested_documents(spark, encode, tmp_path):
    rows = [(doc_id, generate_text(random.Random(doc_id), 50)) for doc_id in range(20)]
    write_tokens(create_df(spark, rows), str(tmp_path), resolve_tokenizer_path(None))
    first_file = min(tmp_path.rglob("*.zst"))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(first_file.read_bytes(), read_across_frames=True)
        .readall()
    )
    assert decompressed.startswith(
        np.frombuffer(encode(rows[0][1]) + encode(rows[1][1]), "<u4")
        .astype("<u2")
        .tobytes()
    )

    # Deliberately corrupt the first document's frame.
    corrupted = bytearray(first_file.read_bytes())
    corrupted[60] ^= 1
    first_file.write_bytes(corrupted)
    assert to_sorted_rows(
        read_tokens(spark, str(tmp_path), [1, 17, 99]).select("doc_id", "ids")
    ) == to_sorted_rows((doc_id, encode(rows[doc_id][1])) for doc_id in (1, 17))
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_tokens(spark, str(tmp_path), [0]).collect()
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(bytes(corrupted[:-1])))


def test_rerun_overwrites_output_even_with_empty_input(spark, tmp_path):
    for rows in ([(1, "one")], []):
        write_tokens(
            create_df(spark, rows), str(tmp_path), resolve_tokenizer_path(None)
        )
        assert read_tokens(spark, str(tmp_path)).count() == len(rows)


FRAGMENTS = [*" \n\t\r\x85\xa0\u2003\x1c", *"aéà語😀'7.", "  ", "the", "'s"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_tokenizer(name):
    path = resolve_tokenizer_path(None).replace("byte_bpe_50k.json", name)
    tokenizer = Tokenizer.from_file(path)
    encoder = TokenEncoder(path)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
                "".join
            )
        )
    )
    def assert_same_token_ids(texts):
        encoded = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(pa.array(texts, pa.string()))
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_token_ids()


def test_tokenize_job_reports_checksums_from_token_files(spark, encode):
    tables_dir = get_shared_tables_dir("sf0.001")
    encoded = sorted(
        (row["doc_id"], encode(row["text"]))
        for row in read_rows(tables_dir, "documents")
    )
    offsets = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, offsets)
    ]
    assert to_sorted_rows(jobs.tokenize(spark, tables_dir)) == to_sorted_rows(expected)


def test_ignores_partial_files_from_failed_task_attempts(spark, tmp_path):
    write_tokens(
        create_df(spark, [(1, "one"), (2, "two")]),
        str(tmp_path),
        resolve_tokenizer_path(None),
    )
    token_file = min(tmp_path.rglob("*.zst"))
    # Simulate the partial file a task leaves when its executor is lost mid-write.
    token_file.with_stem(f"{token_file.stem}-lost").write_bytes(
        token_file.read_bytes()[:9]
    )
    assert to_sorted_rows(
        read_tokens(spark, str(tmp_path)).select("doc_id", "start")
    ) == [(1, 0), (2, 2)]

"""Read CSV files of any size in parallel, without letting a malformed line affect other records.

Files are always read line by line, and each line is parsed in the scan task as if it were a complete record. A clean
file needs only that scan, and only the requested columns are stored. Otherwise the few *irregular* lines go through a
second pass, while the regular lines stay in their partitions.

A record is multiline if its first line ends inside a quoted field, and the lines up to the next one with an odd quote
count form a well-formed record with as many fields as the header. A line can close one such record and appear to open
another, so a prefix scan over the whole file propagates the quote state between them. Any line outside a multiline
record is parsed on its own, so an unclosed quote never consumes the lines after it.
"""

import csv
import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    every,
    explode,
    explode_outer,
    floor,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from tripweave import filesystem
from tripweave.scaling import ordering
from tripweave.scaling.joins import unskewed_join, lookup_join
from tripweave.scaling.scratch import materialize, materialize_in_session
from tripweave.scaling.sizing import get_max_group_rows, create_session_with_split_size

# Fault types for malformed lines. Only BAD_QUOTING causes the record to be dropped.
BAD_QUOTING = "bad_quoting"
MISSING_FIELDS = "missing_fields"
EXTRA_FIELDS = "extra_fields"
FAULTS_SCHEMA = "file string, line_no bigint, fault string, line string"

MAX_RECORD_LINES = 1000

# Maximum input per parse task. By default, Spark scales splits with the file size up to the session's split size.
MAX_SPLIT_BYTES = 16 << 20

# RFC 4180. Within a single line, a quote that does not start a field is treated as a literal character.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_STRICT_FIELDS_PATTERN = rf'(?:(?:{_OPEN_QUOTE_PATTERN}"|[^",]*+),)*+'
_TOLERANT_FIELD_PATTERN = rf'({_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+),'

_HEADER_STRIP_CHARS = ' "\N{BYTE ORDER MARK}'
_HEADER_BYTES = 1 << 16
_LINE_KEYS = ["file", "line_no"]
_RUN_KEYS = ["file", "mark", "first", "last"]


class CsvTable(NamedTuple):
    """The parsed ``records``, with column names from the header, and the per-line ``faults``.

    ``faults`` has the schema ``FAULTS_SCHEMA``, or is None if all lines are regular.
    """

    records: DataFrame
    faults: DataFrame | None


def _split_fields(text: Column) -> Column:
    """Split a record into still-quoted fields. Return null if a quote is unclosed or has trailing text."""
    terminated = concat(text, lit(","))
    fields = when(
        terminated.rlike(rf"\A(?:{_TOLERANT_FIELD_PATTERN})*+\z"),
        regexp_extract_all(terminated, lit(_TOLERANT_FIELD_PATTERN)),
    )
    return when(text.contains('"'), fields).otherwise(split(text, ","))


def _decode_fields(positions: Iterable[int]) -> dict[str, Column]:
    """Unquote and unescape ``fields`` at the given positions, using positional names to avoid header collisions."""

    def decode(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).when(field != "", field)

    return {f"value_{index}": decode(get("fields", index)) for index in positions}


def _has_odd_quotes(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def _ends_in_quotes(text: Column) -> Column:
    return text.rlike(rf"\A{_STRICT_FIELDS_PATTERN}{_OPEN_QUOTE_PATTERN}\z")


def _is_well_formed(text: Column) -> Column:
    return concat(text, lit(",")).rlike(rf"\A{_STRICT_FIELDS_PATTERN}\z")


def _prepend_quote(text: Column) -> Column:
    return concat(lit('"'), text)


def _read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the column names and line separator of the first file that has a header."""
    for file in filesystem.list_data_files(spark, path):
        head = filesystem.read_head_bytes(spark, file, _HEADER_BYTES).decode(
            "utf-8-sig", "replace"
        )
        if match := re.match(r"\s*(\S[^\r\n]*)(\r(?!\n))?", head):
            return [
                name.strip(_HEADER_STRIP_CHARS) for name in next(csv.reader([match[1]]))
            ], match[2] or "\n"
    return [], "\n"


def _read_raw_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each line's ``text`` and ``ending``, with an ``id`` that is sequential within each ``split`` of a ``file``.

    The result may belong to a separate SparkSession, so materialize it with :func:`materialize_in_session`.
    """
    terminated = concat("value", lit(separator))
    has_mixed_endings = col("value").contains("\r" if separator == "\n" else "\n")
    lines = when(
        has_mixed_endings,
        regexp_extract_all(terminated, lit(r"([^\r\n]*+(?:\r\n?|\n))")),
    ).otherwise(array(terminated))
    metadata_cols = col("_metadata.file_name").alias("file"), col(
        "_metadata.file_block_start"
    ).alias("split")
    raw = col("raw")
    ending = (
        when(raw.endswith("\r\n"), "\r\n")
        .when(raw.endswith("\n"), "\n")
        .otherwise("\r")
    )
    return (
        create_session_with_split_size(spark, MAX_SPLIT_BYTES)
        .read.text(path, lineSep=separator)
        .select(*metadata_cols, explode_outer(lines).alias("raw"))
        .withColumns(
            {
                "id": monotonically_increasing_id(),
                "text": rtrim(raw, lit("\r\n")),
                "ending": ending,
            }
        )
        .drop("raw")
    )


def _parsed(
    raw_lines: DataFrame, names: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    """Parse each line into the requested ``values``, and set ``text`` to null on regular, non-blank lines."""
    text = col("text")
    header_matches = (
        btrim(coalesce(value, lit("")), lit(_HEADER_STRIP_CHARS)) == name
        for value, name in zip(_decode_fields(range(len(names))).values(), names)
    )
    is_regular = equal_null("width", lit(len(names))) & ~(
        text.contains('"') & _has_odd_quotes(text)
    )
    return (
        raw_lines.withColumns(
            {"fields": _split_fields(text), "is_blank": trim(text) == ""}
        )
        .withColumns(
            {
                "width": array_size("fields"),
                "is_header": reduce(and_, header_matches),
                **values,
            }
        )
        .withColumn("is_regular", is_regular | col("is_blank"))
        .withColumn("text", when(~col("is_regular") | col("is_blank"), text))
        .drop("fields")
    )


def _has_irregular_lines(lines: DataFrame, path: str) -> bool:
    """Return whether any line is irregular. Raise ValueError unless every file starts with the same header."""
    first_split_line_id = when((col("split") == 0) & ~col("is_blank"), col("id"))
    has_header = min_by("is_header", first_split_line_id).alias("headed")
    all_regular = every("is_regular").alias("tidy")
    file_stats_df = lines.groupBy("file").agg(has_header, all_regular)
    flagged_file = (
        file_stats_df.where("NOT headed OR NOT tidy")
        .orderBy(asc_nulls_last("headed"))
        .first()
    )
    if flagged_file and flagged_file.headed is False:
        raise ValueError(
            f"{flagged_file.file} does not start with the same header as the other files of {path}"
        )
    return flagged_file is not None


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``line_no`` within its file, using a cumulative sum of per-split line counts."""
    splits_df = lines.groupBy("file", "split").agg(
        F.max("id").alias("last_id"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets_df = materialize(
        splits_df.select(
            "file", "split", (cumulative_lines - col("last_id")).alias("offset")
        )
    )
    return lookup_join(lines, offsets_df, ["file", "split"]).withColumn(
        "line_no", col("id") + col("offset")
    )


def _scan_lines(rows: DataFrame, line_col: str, **scans: ordering.Scan) -> DataFrame:
    """Run prefix scans over each file, ordered by ``line_col``, in slices small enough for one task."""
    slice_id = floor(col(line_col) / get_max_group_rows(rows.sparkSession))
    return ordering.scan_in_slices(rows, ["file"], [line_col], slice_id, **scans)


def _find_multiline_runs(irregular_df: DataFrame, max_lines: int) -> DataFrame:
    """Find runs of lines that may form a multiline record, and return one row per ``line_no`` in each run.

    A run starts at a ``first`` line that opens a quote. It ends at ``last``, the next line with an odd quote count,
    which must close the quote. ``mark`` is the row number of ``first`` among the file's lines with an odd quote count.
    """
    text = col("text")
    odd_quotes_df = irregular_df.where(_has_odd_quotes(text)).select(
        *_LINE_KEYS,
        _ends_in_quotes(text).alias("opens"),
        _is_well_formed(_prepend_quote(text)).alias("closes"),
    )
    lead_scans = {
        "last": ordering.following("line_no"),
        "closed": ordering.following("closes"),
    }
    return (
        _scan_lines(
            odd_quotes_df, "line_no", mark=ordering.row_number_scan(), **lead_scans
        )
        .withColumnRenamed("line_no", "first")
        .where(col("opens") & col("closed") & (col("last") - col("first") < max_lines))
        .select(*_RUN_KEYS, explode(sequence("first", "last")).alias("line_no"))
    )


def _attach_line_text(
    runs_df: DataFrame, kept: DataFrame, numbered_df: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Add ``text`` and ``ending`` to each line in ``runs_df``, plus ``id`` for lines that parsed as regular records.

    ``kept`` does not hold the text of regular records, so in the rare case that a run has any, the files are reread.
    """
    joined_df = materialize(
        unskewed_join(
            runs_df, kept.select(*_LINE_KEYS, "text", "ending"), _LINE_KEYS, "left"
        )
    )
    missing_text_df = joined_df.where(col("text").isNull()).drop("text", "ending")
    if missing_text_df.isEmpty():
        return joined_df.withColumn("id", lit(None).cast("long"))
    with_ids_df = materialize(
        unskewed_join(
            numbered_df.select(*_LINE_KEYS, "id"), missing_text_df, _LINE_KEYS
        )
    )
    # A second scan may be split differently, so ids are not stable across scans. Join on line numbers instead.
    reread_df = _add_line_numbers(
        materialize_in_session(kept.sparkSession, raw_lines)
    ).select(*_LINE_KEYS, "text", "ending")
    return unskewed_join(reread_df, with_ids_df, _LINE_KEYS).unionByName(
        joined_df.dropna(subset="text"), allowMissingColumns=True
    )


def _parse_candidate_records(lines: DataFrame, width: int) -> DataFrame:
    """Parse the ``fields`` of each run that is a well-formed record. ``regular_ids`` lists the run's regular lines."""
    text = col("text")
    line_text = concat(
        text, when(col("line_no") < col("last"), col("ending")).otherwise("")
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", line_text.alias("piece"))))["piece"],
        "",
    )
    runs_df = lines.groupBy(*_RUN_KEYS).agg(
        record_text.alias("text"), collect_list("id").alias("regular_ids")
    )
    parsed_df = (
        runs_df.where(_is_well_formed(text))
        .withColumn("fields", _split_fields(text))
        .drop("text")
    )
    return parsed_df.where(size("fields") == width)


def _resolve_overlapping_records(candidates_df: DataFrame) -> DataFrame:
    """Keep the candidates from :func:`_parse_candidate_records` that do not start on an accepted record's last line.

    The quote state toggles at each boundary in a chain of overlapping runs, so every other run in a chain is a record.
    """
    ends_df = candidates_df.select(
        "file", col("last").alias("first"), lit(True).alias("overlaps")
    )
    overlaps_df = unskewed_join(candidates_df, ends_df, ["file", "first"], "left")
    chains_df = overlaps_df.withColumn(
        "opening_mark", when(col("overlaps").isNull(), col("mark"))
    )
    scanned_df = _scan_lines(
        chains_df, "first", chain=ordering.running_max("opening_mark")
    )
    return scanned_df.where((col("mark") - col("chain")) % 2 == 0).select(
        *candidates_df.columns
    )


def _parse_irregular_csv(
    raw_lines: DataFrame,
    lines: DataFrame,
    values: dict[str, Column],
    width: int,
    max_lines: int,
) -> CsvTable:
    numbered_df = _add_line_numbers(lines)
    with_text_df = materialize(
        numbered_df.dropna(subset="text").select(
            *_LINE_KEYS, "text", "ending", "width", "is_regular"
        )
    )
    irregular_df = with_text_df.where("NOT is_regular")
    run_lines_df = _attach_line_text(
        _find_multiline_runs(irregular_df, max_lines),
        with_text_df,
        numbered_df,
        raw_lines,
    )
    candidates_df = materialize(_parse_candidate_records(run_lines_df, width))
    multiline_df = materialize(_resolve_overlapping_records(candidates_df))
    consumed_lines_df = multiline_df.select(
        "file", explode(sequence("first", "last")).alias("line_no")
    )
    standalone_df = materialize(
        irregular_df.join(consumed_lines_df.hint("merge"), _LINE_KEYS, "left_anti")
    )
    consumed_ids_df = materialize(
        multiline_df.select(explode("regular_ids").alias("id"))
    )

    regular_df = unskewed_join(
        lines.where("is_regular AND NOT is_blank AND NOT is_header"),
        consumed_ids_df,
        ["id"],
        "left_anti",
    )
    parseable_df = standalone_df.where(col("width").isNotNull() & (col("line_no") > 1))
    recovered_df = (
        multiline_df.select("fields")
        .union(parseable_df.select(_split_fields(col("text"))))
        .withColumns(values)
    )
    num_fields = col("width")
    fault = (
        when(num_fields.isNull(), BAD_QUOTING)
        .when(num_fields < width, MISSING_FIELDS)
        .when(num_fields > width, EXTRA_FIELDS)
    )
    faults_df = standalone_df.select(
        *_LINE_KEYS, fault.alias("fault"), col("text").alias("line")
    ).dropna()
    return CsvTable(
        regular_df.select(*values).union(recovered_df.select(*values)), faults_df
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Collection[str] | None = None,
    max_record_lines: int = MAX_RECORD_LINES,
) -> CsvTable:
    """Read a UTF-8 CSV file, or a directory of files with the same header, into string columns.

    If ``columns`` is given, only those present in the header are decoded and stored. This does not change which records
    and faults are returned. The files are scanned once, unless a line inside a quoted field also parses as a record.

    Line endings may be any mix of LF, CRLF and CR, and quoted line breaks are preserved. Values are not trimmed.
    An empty field is null, and ``""`` is the empty string. Blank lines and repeated headers are skipped. For
    duplicate column names the first occurrence is used, and a file without a header has no columns.

    A line with too few or too many fields is reported, then padded with nulls or truncated. A line with invalid
    quoting is reported and dropped. A quote still open after ``max_record_lines`` lines is treated as unclosed.
    """
    names, separator = _read_header(spark, path)
    if not names:
        return CsvTable(spark.range(0).select(), None)
    column_positions = {
        name: names.index(name)
        for name in names
        if name and (columns is None or name in columns)
    }
    raw_lines = _read_raw_lines(spark, path, separator)
    values = _decode_fields(column_positions.values())
    lines = materialize_in_session(spark, _parsed(raw_lines, names, values))
    if _has_irregular_lines(lines, path):
        records_df, faults_df = _parse_irregular_csv(
            raw_lines, lines, values, len(names), max_record_lines
        )
    else:
        records_df = lines.where("NOT is_blank AND NOT is_header")
        faults_df = None
    return CsvTable(records_df.select(*values).toDF(*column_positions), faults_df)

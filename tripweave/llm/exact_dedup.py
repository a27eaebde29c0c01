"""Finding exact copies by their recipes of content-defined chunks (Muthitacharoen, Chen and Mazières 2001).

A text is cut wherever its own bytes say so, and each chunk gets an identifier that no other content has: its hash,
and a variant number that tells apart contents whose hashes clash. A text's *recipe* is the list of its chunks'
identifiers, and two texts are equal exactly if their recipes are. No whole text is ever shuffled. A chunk's bytes
move at most once per task, to be compared with the others of its hash, and all later steps move only recipes.
Everything here is built from DataFrame functions.
"""

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    decode,
    explode,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nvl,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tripweave.llm.rows import keep_first_per_group, row_key
from tripweave.scaling.joins import prefilter_by_bitmap, lookup_join
from tripweave.scaling.scratch import materialize, materialize_and_release

WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class ChunkingConfig:
    """How texts are cut and their chunks hashed. None of this changes which texts are equal."""

    min_bytes: int = 256
    max_bytes: int = 8192
    # A chunk ends with an anchor of this many bytes. About one place in 2 ** anchor_bytes is an anchor.
    anchor_bytes: int = 10
    hash_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            0
            < self.anchor_bytes
            <= min(32, self.min_bytes)
            <= self.min_bytes
            <= self.max_bytes
        ):
            raise ValueError(
                "expected 0 < anchor_bytes <= min_bytes <= max_bytes, and at most 32 anchor_bytes"
            )
        if not 0 < self.hash_bits <= 64:
            raise ValueError("hash_bits must be between 1 and 64")

    def _anchor(self) -> str:
        """A pattern whose every place admits its own arbitrary half of the byte values, as a rolling hash would.

        The lead bytes of UTF-8 are passed over, because they hardly vary within a script.
        """
        draws = {even: sha256(bytes([even])).digest() for even in range(0, 0xC0, 2)}
        halves = (
            [even + draw[place] % 2 for even, draw in draws.items()]
            for place in range(self.anchor_bytes)
        )
        return r"[\xc0-\xff]?+".join(
            "[" + "".join(rf"\x{value:02x}" for value in half) + "]" for half in halves
        )

    def chunks(self, text: Column) -> Column:
        """A text's chunks in order. Each character stands for one byte, so all scripts are cut alike."""
        least = self.min_bytes - self.anchor_bytes
        most = self.max_bytes - self.anchor_bytes
        pattern = f"(?s).{{{least},{most}}}?{self._anchor()}|.{{1,{self.max_bytes}}}"
        return regexp_extract_all(
            decode(text.cast("binary"), "ISO-8859-1"), lit(pattern), 0
        )

    def hash_of(self, chunk: Column) -> Column:
        """The first part of a chunk's identifier."""
        return shiftright(xxhash64(chunk), 64 - self.hash_bits)


def _remove_characters(characters: str) -> Column:
    return reduce(
        lambda text, character: replace(text, lit(character)),
        characters,
        coalesce("text", lit("")),
    )


def _resolve_hash_collisions(chunks: DataFrame, hashes: DataFrame) -> DataFrame:
    """For each ``row_key`` that has any, the ``variants`` above 0 of its chunks, by their position.

    A chunk whose hash occurs once cannot be taken for another. All others are compared byte by byte, and the
    contents that share a hash are numbered in their order.
    """
    repeated = hashes.groupBy("hash").count().where(col("count") > 1)
    contents = (
        prefilter_by_bitmap(chunks, repeated, ["hash"])
        .select("hash", "chunk")
        .distinct()
    )
    clashing = materialize_and_release(
        contents.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    ambiguous = materialize(
        lookup_join(chunks, clashing, ["hash"], "left_semi").distinct()
    )
    variant = row_number().over(Window.partitionBy("hash").orderBy("chunk")) - 1
    numbered = (
        ambiguous.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant)
        .where("variant > 0")
    )
    by_position = map_from_entries(collect_list(struct("position", "variant"))).alias(
        "variants"
    )
    return materialize(
        lookup_join(ambiguous, numbered, ["hash", "chunk"])
        .groupBy("row_key")
        .agg(by_position)
    )


def compute_content_signatures(
    documents: DataFrame,
    ignored: str = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Every row's ``row_key``, a ``row_no`` of its own, ``n_chars``, ``text_sha256`` and ``recipe``.

    The last two describe the text without its ``ignored`` characters. A null or empty text has an empty recipe.
    """
    n_chars = coalesce(length("text"), lit(0)).alias("n_chars")
    texts = documents.select(
        row_key(), n_chars, _remove_characters(ignored).alias("content")
    )
    cut = chunking.chunks(col("content"))
    listed = materialize(
        texts.select(
            "row_key",
            monotonically_increasing_id().alias("row_no"),
            "n_chars",
            sha2("content", 256).alias("text_sha256"),
            transform(cut, chunking.hash_of).alias("hashes"),
        )
    )
    chunks = texts.select("row_key", posexplode(cut).alias("position", "chunk"))
    chunks = chunks.withColumn("hash", chunking.hash_of(col("chunk")))
    variants = _resolve_hash_collisions(
        chunks, listed.select(explode("hashes").alias("hash"))
    )

    def identifier(chunk_hash: Column, position: Column) -> Column:
        variant = coalesce(try_element_at("variants", position), lit(0))
        return struct(chunk_hash.alias("hash"), variant.alias("variant"))

    verified = lookup_join(listed, variants, ["row_key"], "left")
    return verified.withColumn("recipe", transform("hashes", identifier)).drop(
        "hashes", "variants"
    )


def _assign_duplicate_groups(
    documents: DataFrame, ignored: str, chunking: ChunkingConfig
) -> DataFrame:
    """The :func:`recipes` with their ``group_size``, and as ``first`` the key and number of the row that stays."""
    no_id = col("row_key.doc_id").isNull().alias("no_id")
    preference = struct(
        (-col("n_chars")).alias("shortness"), no_id, "row_key", "row_no"
    )
    rows = compute_content_signatures(documents, ignored, chunking)
    groups = rows.groupBy("recipe").agg(
        count("*").alias("group_size"), F.min(preference).alias("first")
    )
    copied = materialize_and_release(groups.where(col("group_size") > 1))
    matched = lookup_join(rows, copied, ["recipe"], "left", spread_by=["row_no"])
    return matched.withColumns(
        {"group_size": nvl("group_size", lit(1)), "first": nvl("first", preference)}
    )


def find_duplicate_groups(
    documents: DataFrame,
    ignored: str = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Group the texts that are identical without their ``ignored`` characters, and choose the row that stays.

    That is the one with the most code points in its original text, then the smallest ``doc_id``; a null id comes
    last. Gives one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, which
    describes the compared text but plays no part in comparing it.

    Texts of any length are compared whole. Null and empty texts are equal. Repeated rows all count, and exactly
    one row of every group is kept. Other columns are ignored, and an empty table gives an empty result.
    """
    return _assign_duplicate_groups(documents, ignored, chunking).select(
        "row_key.doc_id",
        col("first.row_key.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("first.row_no")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    ignored: str = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """The rows that :func:`copy_groups` keeps, unchanged and with exactly their own columns."""
    classified = _assign_duplicate_groups(documents, ignored, chunking)
    return keep_first_per_group(
        documents, classified.select("row_key", col("first.row_key").alias("first"))
    )

"""Job entry points. Each runs an operator on a full table from an input folder and returns a compact report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    struct,
    xxhash64,
)

from tripweave.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    lexical_search,
    mixing,
    quality,
    sharding,
    simhash,
    spelling,
    substring_dedup,
    suffix_dedup,
    token_files,
    warc,
)
from tripweave.llm.rows import text_bytes
from tripweave.llm.tables import (
    repartition_small_table,
    read_table,
    resolve_tokenizer_path,
)
from tripweave.scaling.scratch import materialize, create_scratch_dir

# Per-document storage overhead in a shard, in bytes, excluding the text.
RECORD_OVERHEAD = 16


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def repeated_bytes(spark: SparkSession, folder: str, min_bytes: int = 50) -> DataFrame:
    """Remove byte sequences that also occur in an earlier document, and return per-document statistics."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        _read_document_texts(spark, folder), min_bytes
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str, min_words: int = 13) -> DataFrame:
    """Remove word sequences that also occur in an earlier document, and return per-document statistics."""
    deduplicated = substring_dedup.remove_repeated_words(
        _read_document_texts(spark, folder), min_words
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using the base rules and its similarity to documents labeled as good."""
    documents = _read_document_texts(spark, folder)
    trusted = quality.select_trusted_documents(
        documents, read_table(spark, folder, "labels")
    )
    log_ratios = quality.fit_log_ratios(trusted, documents)
    return quality.score_quality(
        repartition_small_table(documents, "doc_id"), log_ratios
    ).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items."""
    items = decontamination.split_questions_and_answers(
        read_table(spark, folder, "benchmark")
    )
    return decontamination.flag_contaminated(
        repartition_small_table(_read_document_texts(spark, folder), "doc_id"), items
    ).drop("text")


def source_schedule(
    spark: SparkSession,
    folder: str,
    weights: str | None = None,
    epochs: int = 1,
    max_share: float = 0.05,
) -> DataFrame:
    """Assign each document a slot in a schedule that mixes the sources at target weights.

    ``weights`` has the form ``web=6,books=3,*=1``, where ``*`` is the default for unlisted sources. If it is omitted,
    sources are weighted by size, with each capped at ``max_share`` of the corpus.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "source")
    if weights is None:
        return mixing.schedule_sources(
            documents,
            mixing.compute_capped_weights(documents, max_share),
            epochs=epochs,
        )
    source_weights = {
        name: float(weight)
        for name, _, weight in (pair.rpartition("=") for pair in weights.split(","))
    }
    return mixing.schedule_sources(
        documents,
        mixing.assign_target_weights(
            documents, source_weights, source_weights.get("*", 0)
        ),
        epochs=epochs,
    )


def near_copies(
    spark: SparkSession, folder: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        repartition_small_table(_read_document_texts(spark, folder), "doc_id"),
        shingle_words,
        max_distance,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Assign documents to shards with equal row counts, co-locating identical texts where they fit."""
    metadata = _read_document_texts(spark, folder).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        xxhash64(text_bytes()).alias("text_hash"),
    )
    documents = materialize(metadata)
    # Only groups too large for any shard are split into a chain of star subgraphs, each small enough for every shard.
    rows_per_shard, remainder = divmod(documents.count(), n_shards)
    max_group_size = max(2, rows_per_shard + (remainder > 0))
    star_size = max(2, rows_per_shard)
    edges = sharding.link_by_equal_key(
        documents, struct("text_crc32", "text_hash"), max_group_size, star_size
    )
    sharded = sharding.shard_documents(documents, edges, n_shards)
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def tokenize(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token IDs to seekable Zstandard files, then read them back to compute checksums."""
    path = output_dir or create_scratch_dir(spark)
    token_files.write_tokens(
        _read_document_texts(spark, folder),
        path,
        resolve_tokenizer_path(tokenizer_file),
    )
    return token_files.compute_token_checksums(spark, path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(
        repartition_small_table(pages, "page_id")
    ).drop("html")


def archive_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and list the records."""
    path = output_dir or create_scratch_dir(spark)
    warc.write_warc(read_table(spark, folder, "pages"), path)
    records = warc.resolve_revisits(
        warc.read_warc(warc.list_published_archives(spark, path)),
        payload_bytes=octet_length("payload").cast("long"),
        payload_digest=sha1("payload"),
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def best_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item using lexical search."""
    index = materialize(
        lexical_search.build_index(
            repartition_small_table(_read_document_texts(spark, folder), "doc_id")
        )
    )
    return lexical_search.search(index, read_table(spark, folder, "benchmark"), k)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify each group's canonical document."""
    return exact_dedup.find_duplicate_groups(_read_document_texts(spark, folder))


def spelling_variants(
    spark: SparkSession, folder: str, min_length: int = spelling.MIN_LENGTH
) -> DataFrame:
    """Map each repeated word in the documents to a much more frequent word that it may be a misspelling of, if any."""
    occurrences = spelling.extract_word_occurrences(
        repartition_small_table(_read_document_texts(spark, folder), "doc_id"),
        min_length,
    )
    return spelling.group_spellings(occurrences, min_length)

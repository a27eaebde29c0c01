"""Remove repeated word sequences by streaming documents through broadcast suffix automata of reference shards.

Matching every document against every shard would take time quadratic in the corpus size. Instead, a hash prefilter
drops unique windows and maps each remaining window to the part of the corpus where it first occurs. These reference
passages are packed into shards, part by part, and each query document is routed only to the shards it may match.
The document is streamed through them from start to end, and the matching statistics alone determine what is removed.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tripweave import filesystem
from tripweave.llm.blocks import (
    BLOCK_BYTES,
    SPANS_TYPE,
    DocumentBlock,
    PartitionedCorpus,
    ReceivedMessages,
    ApproxKeyCounter,
    pack_messages,
    build_spans_column,
)
from tripweave.llm.kernels.arrays import (
    expand_spans,
    search_sorted_keys,
    merge_spans,
    lengths_to_offsets,
    outside_spans_mask,
    run_start_mask,
    window_hashes,
)
from tripweave.llm.kernels.suffix_automaton import SuffixAutomaton
from tripweave.llm.kernels.texts import (
    Minimizers,
    PackedTexts,
    TokenSpans,
    find_minimizers,
    positions_to_rows,
    full_window_mask,
)
from tripweave.scaling.joins import lookup_join
from tripweave.scaling.ordering import scan_in_slices, running_total
from tripweave.scaling.scratch import (
    materialize,
    materialize_and_release,
    releasing_shuffles,
    create_scratch_dir,
    scratch_scope,
)
from tripweave.scaling.sizing import get_shuffle_partitions

_CLAIMS_SCHEMA = "to int, sender bigint, keys array<bigint>, ranks array<bigint>, parts array<int>, again array<boolean>"
_HOLDERS_SCHEMA = "to int, sender bigint, keys array<bigint>, parts array<bigint>, first array<boolean>"
_TEXTS_SCHEMA = "parts array<bigint>, is_reference boolean, block long, rank long, start long, n_words long, text binary"
_MATCHES_SCHEMA = "to int, sender bigint, starts array<bigint>, ends array<bigint>"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text binary"
)

# Together these limit how many automata the Spark driver holds in memory at once.
_SHARDS_PER_BROADCAST = 4
_MAX_CONCURRENT_BROADCASTS = 4


def _tokenize_and_hash(block: DocumentBlock) -> tuple[TokenSpans, np.ndarray]:
    words = block.texts.words()
    return words, block.texts.hashes(words.starts, words.ends)


@dataclass(frozen=True)
class _PassageRouter:
    """Select the reference passages of each corpus part, and the documents that must be matched against them."""

    window: int
    part_words: int
    section_words: int
    counter: ApproxKeyCounter

    def _parts(self, block: int | np.ndarray, local_part_ids: np.ndarray) -> np.ndarray:
        return local_part_ids.astype(np.int64) * self.counter.ranges + block

    def anchors(self, words: TokenSpans, hashes: np.ndarray) -> Minimizers:
        return find_minimizers(
            hashes, words.bounds, (self.window + 1) // 2, self.window
        )

    def claim_windows(self, block: DocumentBlock, inbox: ReceivedMessages) -> pa.Table:
        """Emit the block's first occurrence of each window whose minimizer occurs more than once."""
        words, hashes = _tokenize_and_hash(block)
        minimizers = self.anchors(words, hashes)
        repeated = minimizers.take(self.counter.counts(inbox, minimizers.keys) > 1)
        starts = expand_spans(repeated.starts, repeated.ends)
        ranks = block.ranks[positions_to_rows(words.bounds, starts)]
        window_keys = window_hashes(hashes, self.window)[starts].view(np.int64)
        keys, first_idx, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        return pack_messages(
            keys % self.counter.ranges,
            block.number,
            keys=keys,
            ranks=ranks[first_idx],
            parts=(starts[first_idx] // self.part_words).astype(np.int32),
            again=np.bincount(inverse, ranks > ranks[first_idx][inverse], len(keys))
            > 0,
        )

    def name_holders(self, partition_id: int, inbox: ReceivedMessages) -> pa.Table:
        """For each window shared by multiple documents, send the part where it first occurs to every block containing it."""
        order = np.lexsort(
            (inbox.senders("keys"), inbox.items("ranks"), inbox.items("keys"))
        )
        keys, ranks, parts, repeats_in_block = (
            inbox.items(name)[order] for name in ("keys", "ranks", "parts", "again")
        )
        senders = inbox.senders("keys")[order]
        is_group_start = run_start_mask(keys)
        window_ids = np.cumsum(is_group_start) - 1
        first_idx = np.flatnonzero(is_group_start)[window_ids]
        is_first = ranks == ranks[first_idx]
        is_repeated = (
            np.bincount(window_ids, repeats_in_block | ~is_first)[window_ids] > 0
        )
        parts = self._parts(senders, parts)[first_idx]
        return pack_messages(
            senders[is_repeated],
            partition_id,
            keys=keys[is_repeated],
            parts=parts[is_repeated],
            first=is_first[is_repeated],
        )

    def route(self, block: DocumentBlock, inbox: ReceivedMessages) -> pa.Table:
        """Return the block's reference passages with their source part, and its query documents with their target parts."""
        words, hashes = _tokenize_and_hash(block)
        order = np.argsort(inbox.items("keys"))
        keys, parts, block_has_first = (
            inbox.items(name)[order] for name in ("keys", "parts", "first")
        )
        starts = np.flatnonzero(full_window_mask(words.bounds, self.window))
        found, key_idx = search_sorted_keys(
            keys, window_hashes(hashes, self.window)[starts].view(np.int64)
        )
        starts, parts = starts[found], parts[key_idx]
        rows = positions_to_rows(words.bounds, starts)

        min_local_ranks = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(min_local_ranks, key_idx, block.ranks[rows])
        is_first = block_has_first[key_idx] & (
            block.ranks[rows] == min_local_ranks[key_idx]
        )
        is_reference = is_first & (
            parts == self._parts(block.number, starts // self.part_words)
        )
        references = self._references(
            block, words, starts[is_reference], parts[is_reference]
        )
        return pa.concat_tables(
            [
                references,
                self._visitors(block, words, starts[~is_first], parts[~is_first]),
            ]
        )

    def _references(
        self,
        block: DocumentBlock,
        words: TokenSpans,
        starts: np.ndarray,
        parts: np.ndarray,
    ) -> pa.Table:
        """Merge windows into contiguous passages, grouped by document and part."""
        group_keys = parts * len(block.ranks) + positions_to_rows(words.bounds, starts)
        group_keys, starts, ends = merge_spans(group_keys, starts, starts + self.window)
        source_parts = pa.ListArray.from_arrays(
            np.arange(len(group_keys) + 1), group_keys // len(block.ranks)
        )
        return _extract_passages(
            block, words, starts, ends, source_parts, is_reference=True
        )

    def _visitors(
        self,
        block: DocumentBlock,
        words: TokenSpans,
        starts: np.ndarray,
        parts: np.ndarray,
    ) -> pa.Table:
        """Return the documents, or sections of long documents, that contain the windows, with their target parts."""
        routes = np.stack(
            [
                starts
                - (starts - words.bounds[positions_to_rows(words.bounds, starts)])
                % self.section_words,
                parts,
            ]
        )
        starts, parts = np.unique(routes[:, run_start_mask(*routes)], axis=1)
        offsets = np.flatnonzero(np.append(run_start_mask(starts), True))
        starts = starts[offsets[:-1]]
        document_ends = words.bounds[positions_to_rows(words.bounds, starts) + 1]
        ends = np.minimum(starts + self.section_words + self.window - 1, document_ends)
        return _extract_passages(
            block,
            words,
            starts,
            ends,
            pa.ListArray.from_arrays(offsets, parts),
            is_reference=False,
        )


def _extract_passages(
    block: DocumentBlock,
    words: TokenSpans,
    starts: np.ndarray,
    ends: np.ndarray,
    parts: pa.Array,
    is_reference: bool,
) -> pa.Table:
    byte_spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.table(
        {
            "parts": parts,
            "is_reference": np.full(len(starts), is_reference),
            "block": np.full(len(starts), block.number),
            "rank": block.ranks[positions_to_rows(words.bounds, starts)],
            "start": starts,
            "n_words": ends - starts,
            "text": pa.array(
                [block.texts.data[start:end].tobytes() for start, end in byte_spans],
                pa.binary(),
            ),
        }
    )


def _assign_shards(
    passages: DataFrame, shard_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the references and queries with their ``shard``. A new shard starts every ``shard_words`` reference words."""
    exploded = passages.withColumn("part", explode("parts")).drop("parts")
    part_sizes = (
        exploded.where("is_reference")
        .groupBy("is_reference", "part")
        .agg(F.sum("n_words").alias("size"))
    )
    cumulative_sizes = scan_in_slices(
        part_sizes,
        ["is_reference"],
        ["part"],
        shiftright("part", 16),
        filled=running_total("size"),
    )
    part_shards = materialize(
        cumulative_sizes.select(
            "part", expr(f"(filled - size) DIV {shard_words}").alias("shard")
        )
    )
    references, queries = (
        lookup_join(
            exploded.where(predicate),
            part_shards,
            ["part"],
            spread_by=["block", "start"],
        )
        for predicate in ("is_reference", "NOT is_reference")
    )
    return references, queries


def _tokenize_rows(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    texts = PackedTexts.of(rows["text"])
    words = texts.words()
    return texts.strings(words), words.bounds, rows["rank"].to_numpy()


def _build_automata(references: DataFrame) -> DataFrame:
    def build_automaton(rows: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(*_tokenize_rows(rows.sort_by("rank")))
        return pa.table(
            {"shard": rows["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    repartitioned = references.repartition(
        get_shuffle_partitions(references.sparkSession), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(
        build_automaton, "shard bigint, automaton binary"
    )


def _stream(
    queries: pa.Table | pa.RecordBatch, automaton: SuffixAutomaton, window_size: int
) -> pa.Table:
    """Emit the maximal spans covered by matches of ``window_size`` words, addressed to each query's source block."""
    words, bounds, ranks = _tokenize_rows(queries)
    last_positions = np.flatnonzero(
        automaton.matching_statistics(words, bounds, ranks, window_size) == window_size
    )
    rows, starts, ends = merge_spans(
        positions_to_rows(bounds, last_positions),
        last_positions + 1 - window_size,
        last_positions + 1,
    )
    offsets = (queries["start"].to_numpy() - bounds[:-1])[rows]
    return pack_messages(
        queries["block"].to_numpy()[rows],
        0,
        starts=starts + offsets,
        ends=ends + offsets,
    )


def _persist_by_broadcast_group(df: DataFrame) -> Callable[[int], DataFrame]:
    """Write ``df`` partitioned by broadcast group, and return a function that reads a single group by id."""
    spark = df.sparkSession
    output_dir = f"{create_scratch_dir(df.sparkSession)}/rows"
    with_group_id = df.withColumn(
        "broadcast", expr(f"shard DIV {_SHARDS_PER_BROADCAST}")
    )
    with releasing_shuffles(spark):
        with_group_id.sortWithinPartitions("broadcast", "shard").write.partitionBy(
            "broadcast"
        ).parquet(output_dir)

    def read_group(group_id: int) -> DataFrame:
        paths = [f"{output_dir}/broadcast={group_id}"]
        return spark.read.schema(df.schema).parquet(
            *(path for path in paths if filesystem.exists(spark, path))
        )

    return read_group


def _match_by_broadcast(
    references: DataFrame, queries: DataFrame, window_size: int, output_dir: str
) -> None:
    """Broadcast the automata in small groups, and match each shard's queries against its automaton."""
    spark = references.sparkSession
    last_shard = references.agg(F.max("shard")).first()[0] or 0
    read_automata = _persist_by_broadcast_group(_build_automata(references))
    read_queries = _persist_by_broadcast_group(queries.hint("rebalance", "shard"))

    @inheritable_thread_target(spark)
    def match_group(group_id: int) -> None:
        automata = spark.sparkContext.broadcast(
            dict(zip(*read_automata(group_id).toArrow().to_pydict().values()))
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_automaton = lru_cache(1)(
                lambda shard: SuffixAutomaton.from_bytes(automata.value[shard])
            )
            for batch in batches:
                shards = batch["shard"].to_numpy()
                for start, end in pairwise(
                    np.flatnonzero(np.append(run_start_mask(shards), True))
                ):
                    yield from _stream(
                        batch[start:end], load_automaton(shards[start]), window_size
                    ).to_batches()

        read_queries(group_id).mapInArrow(match_batches, _MATCHES_SCHEMA).write.parquet(
            f"{output_dir}/{group_id}"
        )
        automata.destroy()

    with ThreadPoolExecutor(_MAX_CONCURRENT_BROADCASTS) as pool:
        list(pool.map(match_group, range(last_shard // _SHARDS_PER_BROADCAST + 1)))


def _match_by_shuffle(
    references: DataFrame,
    queries: DataFrame,
    window_size: int,
    output_dir: str,
    lane_words: int,
) -> None:
    """Cogroup each automaton with its queries. Hot shards are salted, with one replica per ``lane_words`` query words."""
    salt_counts = materialize(
        queries.groupBy("shard").agg(ceil(F.sum("n_words") / lane_words).alias("lanes"))
    )
    replicated_automata = lookup_join(
        _build_automata(references), salt_counts, ["shard"]
    ).withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    salted_queries = lookup_join(
        queries, salt_counts, ["shard"], spread_by=["block", "start"]
    ).withColumn("lane", pmod(xxhash64("block", "start"), "lanes"))

    def match_cogroup(automaton_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return _stream(
            query_rows,
            SuffixAutomaton.from_bytes(automaton_rows["automaton"][0].as_py()),
            window_size,
        )

    grouped_automata, grouped_queries = (
        df.toDF(*df.columns).groupBy("shard", "lane")
        for df in (replicated_automata, salted_queries)
    )
    with releasing_shuffles(references.sparkSession):
        grouped_automata.cogroup(grouped_queries).applyInArrow(
            match_cogroup, _MATCHES_SCHEMA
        ).write.parquet(f"{output_dir}/all")


def _remove_matched_spans(block: DocumentBlock, inbox: ReceivedMessages) -> pa.Table:
    words = block.texts.words()
    starts = inbox.items("starts")
    rows, starts, ends = merge_spans(
        positions_to_rows(words.bounds, starts), starts, inbox.items("ends")
    )
    word_counts = np.diff(words.bounds)
    removed_counts = np.bincount(rows, ends - starts, len(word_counts)).astype(np.int64)

    remaining_words = block.texts.strings(words).filter(
        outside_spans_mask(len(words.starts), starts, ends)
    )
    words_by_document = pa.LargeListArray.from_arrays(
        lengths_to_offsets(word_counts - removed_counts),
        remaining_words.cast(pa.binary()),
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": word_counts,
            "n_removed": removed_counts,
            "spans": build_spans_column(words.bounds, rows, starts, ends),
            "text": pc.binary_join(words_by_document, b" "),
        }
    )


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 13,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_words: int = 100_000,
    section_words: int = 4096,
    broadcast: bool = True,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row with
    ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as half-open word index ranges, and ``text``,
    the remaining words joined by single spaces. Matches are computed on the original input, not the deduplicated text.
    A 64-bit hash collision could route a window to the wrong shard and leave it in place, but cannot wrongly remove a word.

    A null text has no words, and a text with fewer than ``min_words`` words keeps all of them. Texts longer than
    ``section_words`` are processed in overlapping sections to avoid a cost quadratic in their length. Rows with the
    same id are not deduplicated against each other, null ids sort last, and other columns are ignored. Empty input
    produces an empty result.

    A shard holds ``shard_words`` words plus at most one part, meaning the passages from a ``shard_words``-word range
    of the corpus. This bounds the size of each broadcast, but every automaton still passes through the Spark driver.
    If there is too much repeated text for that, set ``broadcast=False`` to shuffle the automata to their queries
    instead. The tuning parameters do not affect the result.
    """
    if min(min_words, shard_words, section_words) < 1:
        raise ValueError("min_words, shard_words and section_words must be positive")
    spark = documents.sparkSession
    corpus = PartitionedCorpus.of(documents, block_bytes)
    router = _PassageRouter(
        min_words, shard_words, section_words, ApproxKeyCounter(corpus.count)
    )
    minimizer_counts = router.counter.count(
        corpus, lambda block: router.anchors(*_tokenize_and_hash(block)).keys
    )
    first_occurrences = corpus.reduce(
        corpus.map_with(minimizer_counts, router.claim_windows, _CLAIMS_SCHEMA),
        router.name_holders,
        _HOLDERS_SCHEMA,
    )
    matches_dir = create_scratch_dir(spark)
    with scratch_scope():
        passages = materialize_and_release(
            corpus.map_with(first_occurrences, router.route, _TEXTS_SCHEMA)
        )
        references, queries = _assign_shards(passages, shard_words)
        if broadcast:
            _match_by_broadcast(references, queries, min_words, matches_dir)
        else:
            _match_by_shuffle(
                references, queries, min_words, matches_dir, lane_words=10 * shard_words
            )
    matches = spark.read.schema(_MATCHES_SCHEMA).parquet(
        matches_dir, recursiveFileLookup=True
    )
    return corpus.map_with(matches, _remove_matched_spans, _RESULT_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )

"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al. 1996).

Block ``j`` (0-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and must be scheduled before
slot ``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After any number ``t``
of slots, every source has therefore received more than ``w * t - 1`` and fewer than ``w * t + 1`` blocks.

Slots are partitioned into ranges that are scheduled in parallel. The backlog at the end of a range depends only on
the release slots and deadlines, so the result is identical to scheduling all slots sequentially.
This module uses only built-in DataFrame functions.
"""

from collections.abc import Mapping
from math import floor, log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tripweave.llm.rows import rank_in_hash_order, merge_result_columns
from tripweave.scaling.joins import unskewed_join, lookup_join
from tripweave.scaling.ordering import get_top_n_per_key
from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import get_shuffle_partitions

BLOCK_SIZE = 4

# Weights are stored as decimal(38, 0). Their total uses this many digits, leaving the rest for the slot number.
_WEIGHT_DIGITS = 24

# Use several slot ranges per partition so that range partitioning yields roughly equal partition sizes.
_RANGES_PER_PARTITION = 4


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources also match in joins."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _size(size: Column | None) -> Column:
    return (
        (lit(1) if size is None else greatest(size, lit(1))).cast("long").alias("size")
    )


def _random_sort_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def assign_target_weights(
    documents: DataFrame, weights: Mapping[str, float], others: float = 0
) -> DataFrame:
    """Return the ``weight`` of each ``source``, looked up in ``weights`` and defaulting to ``others``."""
    weight_cases = (
        when(col("source") == name, float(weight)) for name, weight in weights.items()
    )
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", coalesce(*weight_cases, lit(float(others))))
    )


def compute_capped_weights(
    documents: DataFrame,
    max_share: float = 0.05,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that keeps small sources in full and stops large ones from dominating.

    The weight is the source's block count, capped at the larger of ``max_share`` of all blocks and an equal share.
    """
    block_counts = documents.groupBy("source").agg(
        ceil(F.sum(_size(size)) / block_size).alias("weight")
    )
    block_counts = materialize(block_counts)
    cap = block_counts.agg(
        F.round(greatest(F.sum("weight") * max_share, avg("weight")))
    ).first()[0]
    return block_counts.withColumn("weight", least("weight", lit(cap).cast("long")))


def _join_source_weights(
    sized_docs: DataFrame, weights: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Return each weighted source's ``blocks`` count and weight as ``turns`` per ``period``, and the source count."""
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    block_counts = sized_docs.groupBy("source").agg(
        ceil(F.sum("size") / block_size).alias("blocks")
    )
    sources = materialize(
        block_counts.join(source_weights.where(col("weight") != 0), "source")
    )
    total, min_weight, n_sources = sources.agg(
        F.sum("weight"), F.min("weight"), count("*")
    ).first()
    if n_sources and not 0 < min_weight <= total < float("inf"):
        raise ValueError("weights must be finite and not negative")

    # Scale via the exponent of the string form: this keeps 0.35:0.15 at exactly 7:3, unlike float multiplication.
    parts = split(col("weight").cast("string"), "E")
    exponent = (
        coalesce(get(parts, 1).cast("int"), lit(0))
        + _WEIGHT_DIGITS
        - 1
        - floor(log10(total or 1))
    )
    scaled_weight = greatest(
        concat_ws("E", parts[0], exponent).cast("decimal(38, 0)"), lit(1)
    )
    period = lit(sources.agg(F.sum(scaled_weight)).first()[0]).cast("decimal(38, 0)")
    return (
        sources.select(
            "source", "blocks", scaled_weight.alias("turns"), period.alias("period")
        ),
        n_sources,
    )


def _periods_to_slots(periods_sql: str) -> Column:
    """Compute ``periods_sql DIV turns``, clamped to an unreachable slot if a tiny weight would cause an overflow."""
    return expr(
        f"IF(double({periods_sql}) / double(turns) < 9e18, ({periods_sql}) DIV turns, bigint(9e18))"
    )


def _release_slot(block_sql: str) -> Column:
    return _periods_to_slots(f"{block_sql} * period")


def _block_deadline(block_sql: str) -> Column:
    return _periods_to_slots(f"({block_sql} + 1) * period - 1") + 1


# First-fit allocation over ``places`` positions: each block in ``queue`` gets the first free one at or after its
# ``earliest``, or -1 if none is left. The state is copied at every step, which is far cheaper for bytes than arrays.
_FIRST_FIT_POSITIONS_SQL = """
aggregate(
    queue.earliest,
    named_struct('free', CAST(repeat('1', places) AS binary), 'taken', ''),
    (state, earliest) -> transform(
        array(instr(CAST(substr(state.free, earliest + 1) AS string), '1')),
        ahead -> named_struct(
            'free', IF(ahead = 0, state.free, overlay(state.free, CAST('0' AS binary), earliest + ahead)),
            'taken', concat(state.taken, ' ', CAST(IF(ahead = 0, -1, earliest + ahead - 1) AS string))
        )
    )[0],
    state -> CAST(split(ltrim(state.taken), ' ') AS array<int>)
)
"""


def _assign_block_positions(
    blocks: DataFrame, n_positions: Column, earliest: Column, *, due_first: bool
) -> DataFrame:
    """Assign each block a ``place`` in its ``range``, by deadline and then source, dropping blocks that do not fit."""
    entry = struct(
        "deadline", "source", "block", "blocks", earliest.cast("int").alias("earliest")
    )
    queues = blocks.groupBy("range").agg(
        sort_array(collect_list(entry), due_first).alias("queue"),
        F.max(n_positions).cast("int").alias("places"),
    )
    assignments = expr(
        f"zip_with(queue, {_FIRST_FIT_POSITIONS_SQL}, (entry, place) -> struct(entry, place))"
    )
    assigned = queues.select("range", inline(assignments).alias("entry", "place"))
    return assigned.where(col("place") >= 0).select("range", "entry.*", "place")


def _get_eligible_blocks(
    sources: DataFrame, n_ranges: int, range_slots: int
) -> DataFrame:
    """Return the blocks that can be scheduled in each slot ``range``, from ``start`` to ``stop`` (exclusive)."""
    ranges = sources.withColumn(
        "range", explode(sequence(lit(0).cast("long"), lit(n_ranges - 1)))
    )
    return (
        ranges.repartition(get_shuffle_partitions(sources.sparkSession), "range")
        .withColumns(
            {
                "start": col("range") * range_slots,
                "stop": (col("range") + 1) * range_slots,
            }
        )
        .withColumn("first_block", expr("start * turns DIV period"))
        .withColumn(
            "block",
            explode(expr("sequence(first_block, (stop * turns - 1) DIV period)")),
        )
        .withColumns(
            {"release": _release_slot("block"), "deadline": _block_deadline("block")}
        )
        .drop("turns", "period")
    )


def _get_backlog_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks from :func:`_get_eligible_blocks` that are still pending at the end of their ``range``.

    No slot is idle, so the backlog at slot ``s`` is the number of earlier releases minus ``s``. A block can only be
    pending if every backlog since its release had capacity for it, and the latest deadlines get that capacity first.
    """
    range_window = Window.partitionBy("range")
    latest_first = range_window.orderBy(desc("release"))
    n_prior_blocks = when(col("block") == col("first_block"), col("block")).otherwise(0)
    n_released = F.sum(n_prior_blocks + 1).over(range_window)
    at_release = n_released - count("*").over(latest_first) - col("release")
    backlogs = blocks.withColumns(
        {
            "at_stop": n_released - col("stop"),
            "at_release": when(col("release") > col("start"), at_release),
        }
    )
    capacity = least(
        "at_stop",
        F.min("at_release").over(
            latest_first.rangeBetween(Window.unboundedPreceding, -1)
        ),
    )
    not_due = backlogs.withColumn("room", capacity).where(col("deadline") > col("stop"))
    not_due = not_due.withColumn(
        "room",
        F.min("room").over(Window.partitionBy("source", "block").orderBy("range")),
    )
    not_due = not_due.repartition(get_shuffle_partitions(blocks.sparkSession), "range")
    return _assign_block_positions(
        not_due, col("at_stop"), col("at_stop") - col("room"), due_first=False
    )


def _slots(sources: DataFrame, epochs: int, range_slots: int) -> DataFrame:
    """Return the ``slot`` of each ``source`` and ``block``, stopping at the first slot whose source is exhausted."""
    supply_sql = f"blocks * {epochs}"
    max_end = (
        sources.agg(
            least(F.min(_block_deadline(supply_sql)) - 1, F.sum(expr(supply_sql)))
        ).first()[0]
        or 0
    )
    blocks = materialize(
        _get_eligible_blocks(sources, max_end // range_slots + 1, range_slots)
    )
    delayed = (
        _get_backlog_blocks(blocks)
        .groupBy("source", "block")
        .agg((F.max("range") + 1).alias("served_in"))
    )
    blocks_by_range = (
        blocks.where(col("release") >= col("start"))
        .join(delayed, ["source", "block"], "left")
        .withColumn("range", coalesce("served_in", "range"))
        .repartition(get_shuffle_partitions(sources.sparkSession), "range")
    )
    start = col("range") * range_slots
    assigned = _assign_block_positions(
        blocks_by_range,
        lit(range_slots),
        greatest(col("release") - start, lit(0)),
        due_first=True,
    )
    slots = materialize(
        assigned.select(
            "source", "block", "blocks", (start + col("place")).alias("slot")
        )
    )
    end_slot = slots.where(f"block >= {supply_sql}").agg(F.min("slot")).first()[0] or 0
    return slots.where(col("slot") < end_slot).drop("blocks")


def schedule_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    *,
    epochs: int = 1,
    seed: int = 0,
    range_slots: int = 4000,
) -> DataFrame:
    """Schedule documents into a mixture that follows the ``weight`` of each ``source`` in ``weights``.

    Each source's documents are ordered randomly by ``seed`` and split into blocks of ``block_size`` documents, or
    ``block_size`` units of ``size``, such as tokens; a document belongs to the block in which it starts. Each document
    appears once per ``epoch``. The mixture ends at the first slot whose source is exhausted, so the weights hold up to
    the last slot. Adds the normalised ``weight``, ``epoch``, ``block``, ``release``, ``deadline``,
    ``selected`` and ``slot``, which is null past the end of the mixture.

    Every source is scheduled with its own weight, however small. Weights of sources without documents are ignored.
    A task processes ``range_slots`` slots at a time, or one per source if that is more; the result is unaffected.

    A null source is treated like any other source. A document whose source has a missing or zero weight appears once
    and is not selected. A null size counts as 1. The text is not inspected. Duplicate rows each get a position, with
    equal ids adjacent, and other columns are preserved. Empty input returns an empty result.
    """
    if min(block_size, epochs, range_slots) < 1:
        raise ValueError("block_size, epochs and range_slots must be positive")
    sized_docs = documents.select(
        _null_safe_source_key(), _size(size), "doc_id", struct("*").alias("row")
    )
    sources, n_sources = _join_source_weights(sized_docs, weights, block_size)
    # Every range has a row for every source, so shorter ranges would produce more rows than there are slots.
    slots = _slots(sources, epochs, max(range_slots, n_sources))

    ranked = rank_in_hash_order(
        sized_docs, ["source"], _random_sort_key(seed), size=col("size")
    )
    last_epoch = when(col("turns").isNull(), 0).otherwise(epochs - 1)
    blocks = (
        lookup_join(ranked, sources, ["source"], "left", spread_by=["place"])
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("block", expr(f"epoch * blocks + (place - size) DIV {block_size}"))
    )
    blocks = lookup_join(blocks, slots, ["source", "block"], "left")
    schedule_columns = {
        "weight": col("turns").cast("double") / col("period").cast("double"),
        "release": _release_slot("block"),
        "deadline": _block_deadline("block"),
        "slot": col("slot"),
        "selected": col("slot").isNotNull(),
    }
    return merge_result_columns(
        blocks.withColumns(schedule_columns), "epoch", "block", *schedule_columns
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_size: int = BLOCK_SIZE,
    *,
    seed: int = 0,
    **options: int,
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, once per epoch and with the input schema.

    Only ids are scheduled. Each source's last selected document gives a cutoff in the random sort order that determines
    how often every other document is emitted, so no text is shuffled. :func:`interleave_sources` orders the result.
    """
    schedule = schedule_sources(
        documents.select("doc_id", "source"), weights, block_size, seed=seed, **options
    )
    selected = (
        schedule.where("selected")
        .groupBy(_null_safe_source_key(), "epoch", _random_sort_key(seed).alias("draw"))
        .count()
    )
    cutoffs = materialize(
        selected.groupBy("source").agg(
            F.max(struct("epoch", "draw", "count")).alias("end")
        )
    )
    keyed = documents.select(
        _null_safe_source_key(),
        _random_sort_key(seed).alias("draw"),
        struct("*").alias("row"),
    )
    rows = lookup_join(keyed, cutoffs, ["source"], spread_by=["draw"])
    n_copies = col("end.epoch") + (col("draw") < col("end.draw")).cast("int")
    tie_rank = row_number().over(
        Window.partitionBy("source").orderBy(xxhash64(col("row").cast("string")))
    )
    cutoff_rows = (
        rows.where(col("draw") == col("end.draw"))
        .withColumn("tie", tie_rank)
        .where("tie <= end.count")
    )
    return rows.select(inline(array_repeat("row", n_copies))).union(
        cutoff_rows.select("row.*")
    )


def _partition_by_slot_range(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Range-partition rows by the ``stretch`` (slot range) of their ``source`` and ``draw``, and add the ``slot``.

    Within a source, slots increase with the sort key ``draw``. Each source's minimum key per range can therefore route
    all rows without a join on their keys. Each slot's minimum key is added as a marker row to forward-fill the slot.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    # Bucket by the leading bits of the sort key so that each row has only a few candidate ranges.
    bucket = shiftright("draw", 64 - n_partitions.bit_length()).alias("cell")
    slot_starts = materialize(
        schedule.groupBy("source", bucket, "slot").agg(F.min("draw").alias("draw"))
    )
    range_length = (slot_starts.agg(F.max("slot")).first()[0] or 0) // (
        _RANGES_PER_PARTITION * n_partitions
    ) + 1
    slot_starts = slot_starts.withColumn("stretch", expr(f"slot DIV {range_length}"))
    range_starts = slot_starts.groupBy("source", "cell", "stretch").agg(
        F.min("draw").alias("draw")
    )
    routes = range_starts.groupBy("source", "cell").agg(
        collect_list(struct("stretch", "draw")).alias("firsts")
    )

    routed = lookup_join(
        rows.withColumn("cell", bucket), materialize(routes), ["source", "cell"], "left"
    )
    range_id = array_max(
        F.filter("firsts", lambda start: start["draw"] <= col("draw"))
    )["stretch"]
    routed = routed.select(range_id.alias("stretch"), "source", "draw", "row")
    partitioned = routed.unionByName(
        slot_starts.drop("cell"), allowMissingColumns=True
    ).repartitionByRange("stretch")
    source_window = Window.partitionBy("stretch", "source").orderBy(
        "draw", asc_nulls_last("slot")
    )
    slot = F.max("slot").over(source_window.rowsBetween(Window.unboundedPreceding, 0))
    return partitioned.withColumn("slot", slot).where(col("row").isNotNull())


def interleave_sources(
    documents: DataFrame, block_size: int = BLOCK_SIZE, seed: int = 0
) -> DataFrame:
    """Assign every row a ``slot`` in a schedule that preserves each source's share of the input.

    Only keys are scheduled. The full rows are then range-partitioned by ``stretch``, the id of a slot range, so
    sorting the result by ``stretch`` and ``slot`` needs no further shuffle. Duplicate rows, such as those from multiple
    epochs, are spread across the schedule at the cost of one extra shuffle. Nulls, other columns and empty input are
    handled as in :func:`schedule_sources`.
    """

    def explode_copies(counts_df: DataFrame) -> DataFrame:
        copies = counts_df.withColumn(
            "copy", explode(sequence(lit(1).cast("long"), "count"))
        )
        return copies.withColumn("doc_id", xxhash64("key", "copy"))

    key = struct(
        "doc_id", xxhash64(struct("*").cast("string")).alias("hash"), "source"
    ).alias("key")
    counts = materialize(documents.select(key).groupBy("key").count())
    copies = explode_copies(counts).select("doc_id", "key.source")
    schedule = schedule_sources(
        copies, compute_capped_weights(copies, 1, block_size), block_size, seed=seed
    )
    rows = documents.select(
        key, col("source"), lit(1).alias("count"), struct("*").alias("row")
    )
    if not counts.where(col("count") > 1).isEmpty():
        rows = unskewed_join(
            get_top_n_per_key(rows.drop("count"), ["key"], ["key"], 1), counts, ["key"]
        )
    routing_keys = _null_safe_source_key(), _random_sort_key(seed).alias("draw")
    partitioned = _partition_by_slot_range(
        explode_copies(rows).select(*routing_keys, "row"),
        schedule.select(*routing_keys, "slot"),
    )
    return merge_result_columns(partitioned, "stretch", "slot")

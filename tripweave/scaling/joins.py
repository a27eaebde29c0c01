"""Joins that stay parallel when one key holds much of the data."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tripweave.scaling.scratch import materialize
from tripweave.scaling.sizing import (
    get_broadcast_threshold,
    estimate_hot_key_shares,
    is_broadcastable,
    is_shuffle_free,
    get_shuffle_partitions,
)

# How many ways every key is split where the rows cannot be counted first.
NUM_SALTS = 8

# A tile pairs about this many rows with as many others.
TILE_ROWS = 512


def _deduplicate_for_existence_join(
    lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """A semi or anti join needs each key once, so its repeats are dropped before the shuffle."""
    return (
        lookup.select(*on).distinct() if how in ("left_semi", "left_anti") else lookup
    )


def unskewed_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """A join on a key whose groups all fit a task, so that what follows can reuse its shuffle.

    The lookup is broadcast if it is checked to be small; the facts never are.
    """
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return facts.join(
        _deduplicate_for_existence_join(lookup, on, how).hint("merge"), list(on), how
    )


def hash_join_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """A hash of the join key that is the same whether a side holds its numbers as ints or as bigints."""
    return xxhash64(
        *(
            (
                col(name).cast("long")
                if isinstance(rows.schema[name].dataType, IntegralType)
                else name
            )
            for name in on
        )
    )


def _get_salt_count(facts: DataFrame) -> Column:
    """How many ways a ``_key_hash`` is split: 1 for most, and for a hot one two to four per partition it would fill."""
    if not is_shuffle_free(facts):
        return lit(NUM_SALTS)
    partitions = get_shuffle_partitions(facts.sparkSession)
    keys_by_salts = defaultdict(list)
    for key, share in estimate_hot_key_shares(facts.select("_key_hash")).items():
        keys_by_salts[2 << math.ceil(math.log2(share * partitions))].append(key)
    choices = (
        when(col("_key_hash").isin(keys), salts)
        for salts, keys in keys_by_salts.items()
    )
    return coalesce(*choices, lit(1))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ()
) -> DataFrame:
    """An inner, left, semi or anti join in which one key may hold much of ``facts``.

    A lookup that is checked to be small is broadcast. Otherwise a hot key's facts are dealt over as many
    partitions as their number calls for, by the hash of ``spread_by``, which a retried task reproduces. Only
    that key's lookup rows are copied. Hot keys are found by a sample, except in streams and where it would
    repeat a shuffle; there every key is split ``SALTS`` ways. Leave ``spread_by`` out where the lookup is as
    large as the facts, and so too large to copy.

    In all cases the extra join key gives each side a shuffle of its own. Only in that shape does
    adaptive execution split every partition that turns out too large; a plain join to an aggregated
    lookup would reuse the aggregate's partitions and send a hot key to one task.
    """
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    copies = _deduplicate_for_existence_join(lookup, on, how)
    facts, copies = (
        rows.withColumn("_key_hash", hash_join_key(rows, on))
        for rows in (facts, copies)
    )
    if not spread_by:
        return facts.join(copies, [*on, "_key_hash"], how).drop("_key_hash")
    salts = _get_salt_count(facts)
    facts = facts.withColumn(
        "_salt", pmod(xxhash64(*spread_by), salts).cast("int")
    ).drop("_key_hash")
    copies = copies.withColumn("_salt", explode(sequence(lit(0), salts - 1))).drop(
        "_key_hash"
    )
    return facts.join(copies, [*on, "_salt"], how).drop("_salt")


def lookup_array_elements(
    rows: DataFrame,
    keys: str,
    lookup: DataFrame,
    values: str,
    derive: Callable[[Column], Column] = lambda found: found,
) -> DataFrame:
    """Add the array ``values``: for each element of the non-empty array ``keys``, its value in the lookup or null.

    The lookup has two columns, a unique key and its value. Equal arrays are looked up once, and no row is taken
    apart, which pays where many rows share an array, as trips share their stops. ``derive`` turns an array of values
    into what the rows get instead, and likewise runs once for equal arrays.
    """
    rows = materialize(rows)
    arrays = materialize(
        rows.select(keys).distinct().withColumn("_array", monotonically_increasing_id())
    )
    elements = arrays.select("_array", posexplode(keys).alias("_index", "_key"))
    found = lookup_join(elements, lookup.toDF("_key", "_value"), ["_key"], "left")
    ordered = sort_array(collect_list(struct("_index", "_key", "_value")))
    answers = found.groupBy("_array").agg(
        ordered["_key"].alias(keys), derive(ordered["_value"]).alias(values)
    )
    return lookup_join(rows, answers, [keys])


def _bitmap_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # A word of the bitmap takes about 64 bytes in a broadcast table.
    words = max(1024, get_broadcast_threshold(lookup.sparkSession) // 64)

    def word_and_bit(rows: DataFrame) -> tuple[Column, Column]:
        key = hash_join_key(rows, on)
        bit = call_function(
            "shiftleft", lit(1).cast("long"), key.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key, 6), lit(words)), bit

    word, bit = word_and_bit(lookup)
    bitmap = lookup.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    word, bit = word_and_bit(facts)
    is_set = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return facts.join(broadcast(bitmap), is_set, how)


def prefilter_by_bitmap(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop, without a shuffle, most facts whose key the lookup lacks, and none whose key it has.

    The lookup's keys are hashed into a bitmap that fits the broadcast limit however many they are.
    """
    return _bitmap_join(facts, lookup, on, "left_semi")


def prefiltered_semi_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """A semi join for a stored table of wide facts, most of which it leaves where they are read.

    The keys that pass :func:`likely_matches` wrongly are found from the keys alone. Only the facts that a second
    bitmap cannot tell from those are shuffled.
    """
    if is_broadcastable(lookup):
        return lookup_join(facts, lookup, on, "left_semi").select(*facts.columns)
    likely = prefilter_by_bitmap(facts.dropna(subset=list(on)), lookup, on)
    keys = likely.select(*on, lit(False).alias("_listed")).union(
        lookup.select(*on, lit(True))
    )
    strays = materialize(
        keys.groupBy(*on)
        .agg(some("_listed").alias("_listed"))
        .where("NOT _listed")
        .select(*on)
    )
    doubtful = lookup_join(
        prefilter_by_bitmap(likely, strays, on), strays, on, "left_anti"
    )
    return _bitmap_join(likely, strays, on, "left_anti").unionByName(doubtful)


def self_join_pairs(
    rows: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Each row (suffix ``_a``) with every row of the same key (``_b``), for results that are themselves pairs.

    A crowded key is cut into slices, and each pair of slices is a tile with a partition of its own. The
    partitions are fixed, because adaptive execution sees only how small the input is.
    """
    sizes = rows.groupBy(*keys).agg(ceil(count("*") / TILE_ROWS).alias("_slices"))
    slices = coalesce("_slices", lit(1))
    dealt = (
        lookup_join(rows, materialize(sizes.where(col("_slices") > 1)), keys, "left")
        .withColumn("_own", pmod(xxhash64(*spread_by), slices))
        .withColumn("_other", explode(sequence(lit(0), slices - 1)))
        .drop("_slices")
    )
    tile = [*keys, "_row", "_column"]
    left, right = (
        add_column_suffix(
            dealt.withColumnsRenamed({"_own": own, "_other": other}), suffix, keep=tile
        ).repartition(get_shuffle_partitions(rows.sparkSession), *tile)
        for suffix, own, other in (("_a", "_row", "_column"), ("_b", "_column", "_row"))
    )
    return left.hint("merge").join(right, tile).drop("_row", "_column")


def add_column_suffix(
    rows: DataFrame, suffix: str, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Suffix all column names but ``keep``, to tell the two sides of a self-join apart."""
    return rows.toDF(
        *(name if name in keep else name + suffix for name in rows.columns)
    )

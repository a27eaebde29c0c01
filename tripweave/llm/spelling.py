"""Grouping rare spellings under the frequent words that are one edit away.

Near words are found by asymmetric q-chunks (Qin et al. 2011). Of two words, the one that is not longer is cut into
two disjoint chunks, and the other offers its positional grams. One edit spoils one chunk at most, so the other one
is among the grams: at its own position if it lies before the edit, and shifted by the difference in length, 0 or 1,
if it lies behind it. Grams at other positions could join nothing and are not listed.

A common beginning or ending would bring far too many words together. But what is left of two near words without
their shared chunk is again one edit apart, so a crowded bucket is split by the chunks of these rests. That loses no
pair, and keeps the comparisons in proportion to the words. Everything here is built from DataFrame functions.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    stack,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from tripweave.llm.rows import sanitize_utf8
from tripweave.scaling.joins import unskewed_join, lookup_join, add_column_suffix
from tripweave.scaling.scratch import LoopState, materialize, materialize_and_release

# Basic Latin letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

MIN_LENGTH = 7

# Words meet if they agree on their ``head`` and ``tail``, and the one cut into chunks has ``width`` more between them.
_BUCKET_KEYS = ["width", "head", "tail"]

# Verifying takes time quadratic in the width, so wider rests are split even if they are few.
_MAX_VERIFY_WIDTH = 64


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """The ``doc_id`` and ``word`` of every maximal run of at least ``min_length`` letters, with A to Z lower-cased.

    ``letters`` is the inside of a character class. Texts of any length are read whole, a null or empty one has no
    words, and repeated rows repeat theirs. Other columns are ignored.
    """
    runs = regexp_extract_all(sanitize_utf8(), lit(f"[{letters}]{{{min_length},}}"), 0)
    run = col("run")
    lowered = when(octet_length(run) == length(run), lower(run))
    word = lowered.otherwise(translate(run, ascii_uppercase, ascii_lowercase))
    return documents.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def _explode_signatures(entries: DataFrame) -> DataFrame:
    """List each entry twice: under the first chunk of its ``rest``, and under the second.

    A ``rest`` is ``shift`` longer than the bucket's ``width``. With shift 0 its chunks are also its grams; with
    shift 1 it has only grams.
    """
    width, head, rest, tail, shift = map(
        col, ("width", "head", "rest", "tail", "shift")
    )
    second = shiftright(width, 1)

    def entry(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("width", "head", "rest", "tail"))
            )
        )

    by_first = entry(
        width - second, concat(head, left(rest, second)), substr(rest, second + 1), tail
    )
    by_second = entry(
        second,
        head,
        left(rest, second + shift),
        concat(substr(rest, second + shift + 1), tail),
    )
    return entries.select("n", "shift", inline(array(by_first, by_second)))


def _build_bounded_buckets(words: DataFrame, bucket_pairs: int) -> DataFrame:
    """Entries in buckets of at most ``bucket_pairs`` comparisons, such that any two near words share a bucket.

    A bucket of width 1 cannot be split. The alphabet bounds it, and its words of equal length are all near.
    """
    shifts = words.select(
        "n", col("word").alias("rest"), explode(lit([0, 1])).alias("shift")
    )
    pending = shifts.withColumns(
        {"width": length("rest") - col("shift"), "head": lit(""), "tail": lit("")}
    )
    pairs = (count_if(col("shift") == 0) * (count("*") - 1).cast("double")).alias(
        "pairs"
    )
    crowded = ((col("pairs") > bucket_pairs) & (col("width") > 1)) | (
        col("width") > _MAX_VERIFY_WIDTH
    )
    settled = []
    while True:
        entries = _explode_signatures(pending).withColumn(
            "bucket", xxhash64(*_BUCKET_KEYS)
        )
        sizes = entries.groupBy("bucket").agg(pairs).where(col("pairs") > 0)
        sized = lookup_join(entries, sizes, ["bucket"], spread_by=["rest"])
        entries = materialize_and_release(
            sized.withColumn("crowded", crowded).drop("bucket", "pairs")
        )
        settled.append(entries.where("NOT crowded").drop("crowded"))
        pending = entries.where("crowded")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def find_similar_words(words: DataFrame, *, bucket_pairs: int = 4096) -> DataFrame:
    """Every ``word`` and ``n`` with each ``near`` word and its ``near_n``, given distinct words with their ``n``.

    Words are near if they differ by exactly one inserted, deleted or replaced code point. ``bucket_pairs`` does not
    change the result.
    """
    grams = _build_bounded_buckets(words, bucket_pairs)
    chunks = add_column_suffix(
        grams.where(col("shift") == 0).drop("shift"), "_cut", keep=_BUCKET_KEYS
    )
    one_way = (col("shift") == 1) | (col("rest_cut") < col("rest"))
    verified = (
        chunks.hint("merge")
        .join(grams, _BUCKET_KEYS)
        .where(one_way & (levenshtein("rest_cut", "rest", 1) == 1))
    )
    # A letter doubled where two chunks meet leaves both intact, so such a pair is found twice.
    spelled = (
        concat("head", rest, "tail").alias(name)
        for rest, name in (("rest_cut", "cut"), ("rest", "word"))
    )
    pairs = verified.select(*spelled, "n_cut", "n").distinct()
    both_ways = stack(lit(2), "word", "n", "cut", "n_cut", "cut", "n_cut", "word", "n")
    return pairs.select(both_ways.alias("word", "n", "near", "near_n"))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """The last ``root`` that each ``word`` reaches from form to form, by pointer jumping."""
    state = LoopState()
    roots = forms.select("word", col("form").alias("root"))
    while True:
        jumped = lookup_join(roots, roots.toDF("root", "further"), ["root"], "left")
        stored = state.store(
            jumped.select("word", coalesce("further", "root").alias("root"), "further")
        )
        roots = stored.drop("further")
        if stored.where(col("further").isNotNull()).isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    min_ratio: float = 10,
    *,
    bucket_pairs: int = 4096,
) -> DataFrame:
    """One row per ``word`` of at least ``min_length`` code points that occurs in at least ``min_count`` rows.

    ``n`` is its number of rows and ``n_near`` that of its :func:`near_words`. Its ``form`` is the most frequent of
    these, ties going to the first in code-point order, provided that ``form_n`` is at least ``min_ratio`` times
    ``n``; otherwise both are null. ``root`` is where following forms ends, which is the word itself if it has none.

    Words of any length and script are compared whole and as given. Null words and other columns are ignored, and
    an empty table gives an empty result.
    """
    if min_ratio <= 1 or min_length < 1:
        raise ValueError("min_ratio must be above 1 and min_length positive")
    counts = (
        occurrences.select("word")
        .where(length("word") >= min_length)
        .groupBy("word")
        .count()
    )
    words = materialize_and_release(
        counts.where(col("count") >= min_count).withColumnRenamed("count", "n")
    )
    commonest = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias(
        "commonest"
    )
    around = (
        find_similar_words(words, bucket_pairs=bucket_pairs)
        .groupBy("word")
        .agg(count("*").alias("n_near"), commonest)
    )
    form = when(-col("commonest.rarity") >= col("n") * min_ratio, col("commonest"))
    columns = {
        "form": form["near"],
        "form_n": -form["rarity"],
        "n_near": coalesce("n_near", lit(0)),
    }
    formed = materialize(
        unskewed_join(words, around, ["word"], "left")
        .withColumns(columns)
        .drop("commonest")
    )
    rooted = unskewed_join(
        formed, _resolve_roots(formed.where(col("form").isNotNull())), ["word"], "left"
    )
    return rooted.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

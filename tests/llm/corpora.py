"""Small synthetic corpora and helpers for the tests."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key block shard slot score kept fingerprint first rank start size stream weight label place draw "
    "document digest payload length original n_words n_chars found turn _first a.b content hash recipe row_no "
    "group_size word run n terms query"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few frequent stop words."""
    syllables = "ta re on in é ber ñu sch al or es ti lo ka".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a"])
        stem = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return stem + rng.choice([""] * 9 + [".", ","])

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_documents(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build documents that exercise edge cases.

    Covers exact and near-duplicates, shared passages, periodic texts, nulls, duplicate rows and unusual whitespace.
    """
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randint(5, 40)) for _ in range(12)]
    texts = []
    for _ in range(70):
        parts = rng.sample(passages, rng.randint(0, 3)) + [
            generate_text(rng, rng.randint(0, 60))
        ]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    for original in [generate_text(rng, 300) for _ in range(3)] + texts[:8]:
        for _ in range(4):
            offset = rng.randrange(len(original) + 1)
            texts.append(
                original[:offset] + rng.choice(["", "x", " new "]) + original[offset:]
            )
    texts += [
        None,
        None,
        "",
        " \n\t\v\f\r",
        "one",
        "Two Words",
        "two words",
        "a" * 49,
        "a" * 50,
        "a" * 400,
        "a" * 120,
    ]
    texts += [
        "ab " * 90,
        "ab " * 13,
        "\0" * 70,
        "\0" * 55 + "z",
        "no\xa0break\u2003here " * 9,
        "😀 É é " * 20,
    ]
    texts += ["line one\nline one\n\n\n \n \nline one\r\nit's <b>&</b> #1 | $5 100% *"]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    id_edge_cases = [
        (rows[5][0], passages[0] + passages[1]),
        (None, rows[6][1]),
        (None, None),
        (-7, passages[2]),
    ]
    return [*rows, *rows[:5], *id_edge_cases]


def run_reference_query(sql: str, tables_dir: str, *tables: str) -> list[tuple]:
    """Run a DuckDB query on the given Parquet tables and return the sorted rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in tables:
            connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return to_sorted_rows(connection.sql(sql).fetchall())


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def to_sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

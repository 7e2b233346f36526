"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "at",
    "en",
    "es",
    "ou",
    "ing",
)

# Names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = (
    "digest",
    "name",
    "row",
    "score",
    "words",
    "values",
    "node",
    "root",
    "spans",
    "size",
    "key",
    "odd.`name",
)

# Rows that every operator must handle: null, empty and blank texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "twice the same"),
    (9004, "twice the same"),
    (9005, "one id"),
    (9005, "two texts ü 漢字 🙂 \x00"),
    (None, "no id"),
    (None, None),
]


def words(rng: Random, count: int, syllables: tuple[str, ...] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(
    rng: Random, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting list values to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

"""Synthetic documents for testing the corpus operators."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """_fields _spans _matches _digest _position row path rank identity count digest set_id
    place score n_tokens epoch n_words findings redacted clean_text words symbol_share""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n ", "one", "ONE", "a b", "É é", "😀 😀", "nul\0byte"]
VOCABULARY = [
    a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "ra", "lte")
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "with.dot"], F.lit("extra"))
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    docs_df = frame(spark, {"doc_id": "bigint", "text": "string"}, rows).repartition(2)
    return with_conflicting_columns(docs_df)


def words(rng: Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def generate_text(rng: Random, num_sentences: int) -> str:
    lengths = [rng.randint(4, 14) for _ in range(num_sentences)]
    return " ".join(
        " ".join(words(rng, length)).capitalize() + "." for length in lengths
    )


def make_near_duplicate(rng: Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, deletions or insertions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect column values into a dict indexed by ``key``, asserting that keys are unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id

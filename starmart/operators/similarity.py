"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(
    df: DataFrame, text_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find pairs ``text_a`` < ``text_b`` at edit distance 1 that match on the ``within`` columns.

    Uses symmetric delete blocking: such strings become equal when a character is deleted from one
    or both. Each distinct string is indexed by itself and its single-character deletions, and only
    strings that share a blocking key are compared. These are all within one insertion of the key,
    which bounds the block size regardless of the table size.
    """
    deletion_variant = F.expr(
        f"concat(left({text_column}, position), substr({text_column}, position + 2))"
    )
    deletion_index = (
        df.select(*within, text_column)
        .distinct()
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(text_column))))
        .select(*within, F.xxhash64(deletion_variant).alias("entry"), text_column)
    )
    left, right = (
        deletion_index.withColumnRenamed(text_column, alias)
        for alias in ("text_a", "text_b")
    )
    return (
        left.join(right.hint("merge"), ["entry", *within])
        .filter("text_a < text_b AND levenshtein(text_a, text_b) = 1")
        .select(*within, "text_a", "text_b")
        .distinct()
    )

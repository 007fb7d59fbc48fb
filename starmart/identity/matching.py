"""Probabilistic record linkage of parties using an unsupervised Fellegi-Sunter model.

Agreement is weighted by term frequency, so rarer values count for more. The duplicate rate and
the rates of spelling and gender mismatches among true duplicates are estimated by expectation
maximisation. A shared customer number is never sufficient, as migrated accounts reuse numbers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import null_safe_equal
from starmart.operators.ordering import first_per_key
from starmart.operators.profiling import value_counts
from starmart.operators.similarity import find_one_edit_pairs
from starmart.scratch import materialize

MATCH_THRESHOLD = 0.9
ITERATIONS = 100


@dataclass(frozen=True)
class MatchModel:
    """Prior odds that two random parties match, and name and gender mismatch rates for matches."""

    odds: float
    misspelt: float = 0.2
    other_gender: float = 0.05

    def probability(self, rarity, misspelt, same_gender, other_gender):
        """Return the match probability. Pass all arrays or all Columns; flags are 0 or 1."""
        name_factor = misspelt * self.misspelt + (1 - misspelt) * (1 - self.misspelt)
        gender_factor = 1 + (1 - 2 * self.other_gender) * (same_gender - other_gender)
        return 1 - 1 / (1 + self.odds * name_factor * gender_factor * 2.0**rarity)


MATCH_FEATURES = ("rarity", "misspelt", "same_gender", "other_gender")


def fit(features: DataFrame, party_count: int) -> MatchModel:
    """Fit the model to pair counts per comparison pattern (a few hundred patterns at most)."""
    model = MatchModel(odds=0.01 / max(party_count, 1))
    patterns = sorted(features.groupBy(*MATCH_FEATURES).count().collect())
    if not patterns:
        return model
    rarity, misspelt, same_gender, other_gender, pair_counts = np.array(
        patterns, dtype=float
    ).T
    for _ in range(ITERATIONS):
        expected_matches = pair_counts * model.probability(
            rarity, misspelt, same_gender, other_gender
        )
        model = MatchModel(
            odds=float(expected_matches.sum() / (party_count * party_count / 2)),
            misspelt=float(
                (expected_matches @ misspelt + 1) / (expected_matches.sum() + 5)
            ),
            other_gender=float(
                (expected_matches @ other_gender + 0.25)
                / (expected_matches @ (same_gender + other_gender) + 5)
            ),
        )
    return model


def with_frequencies(parties: DataFrame) -> DataFrame:
    """Add the ``name`` and ``anchor`` comparison columns and frequency counts for their components.

    ``anchor`` is the blocking key: the birth date, falling back to the customer number.
    """
    match_fields = {
        "first": F.lower("first_name"),
        "last": F.lower("last_name"),
        "anchor": F.coalesce(F.col("birthdate").cast("string"), "customer_number"),
    }
    parties = parties.withColumns(match_fields)
    counts = materialize(value_counts(parties, list(match_fields)))
    for field in match_fields:
        field_counts = counts.filter(F.col("column_name") == field).drop("column_name")
        parties = parties.join(
            field_counts.toDF(field, f"{field}_count"), field, "left"
        )
    return parties.withColumn("name", F.concat("first", F.lit(" "), "last")).drop(
        "first", "last"
    )


def _generate_candidate_pairs(named_parties: DataFrame) -> DataFrame:
    """Generate candidate pairs ``a``, ``b`` by blocking on anchor or name.

    Candidates have the same anchor and similar names, or the same name and a missing birth date
    on at least one side. Parties with identical comparison fields are represented by the smallest
    ID, so a large group yields one pair per member instead of all pairs.
    """
    comparison_cols = ["anchor", "name", "gender"]
    members = named_parties.select(
        "party", "name", "birthdate", F.struct(*comparison_cols).alias("traits")
    )
    representatives = materialize(
        members.groupBy("traits").agg(
            F.min("party").alias("leader"), F.count("*").alias("members")
        )
    )
    intra_group_pairs = members.join(
        representatives.filter("members > 1"), "traits"
    ).select("party", "leader")

    left = representatives.selectExpr(
        "traits.anchor", "traits.name AS text_a", "leader AS a"
    )
    right = left.toDF("anchor", "text_b", "b")
    exact_name_pairs = left.join(
        right.withColumnRenamed("text_b", "text_a"), ["anchor", "text_a"]
    )
    fuzzy_name_pairs = (
        find_one_edit_pairs(
            named_parties.filter("anchor_count > 1"), "name", within=["anchor"]
        )
        .join(left, ["anchor", "text_a"])
        .join(right, ["anchor", "text_b"])
    )
    no_birthdate = (
        named_parties.filter(F.col("birthdate").isNull())
        .groupBy(F.col("name").alias("undated_name"), "gender")
        .agg(F.min("party").alias("a"))
    )
    name_only_pairs = members.join(
        no_birthdate, null_safe_equal("name", "undated_name")
    ).select("a", "party")
    return (
        exact_name_pairs.select("a", "b")
        .union(fuzzy_name_pairs.select("a", "b"))
        .union(intra_group_pairs)
        .union(name_only_pairs)
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_match_features(
    candidates: DataFrame, named_parties: DataFrame, party_count: int
) -> DataFrame:
    """Compute ``MATCH_FEATURES`` per pair. ``rarity`` is the surprisal of the agreement in bits."""

    def surprisal(count_col: str) -> Column:
        return F.log2(party_count / F.greatest(f"x.{count_col}", f"y.{count_col}"))

    def indicator(condition: str) -> Column:
        return F.when(F.expr(condition), 1).otherwise(0)

    same_anchor = indicator("x.anchor = y.anchor")
    anchor_surprisal = F.when(same_anchor == 1, surprisal("anchor_count")).otherwise(0)
    rarity = surprisal("first_count") + surprisal("last_count") + anchor_surprisal
    return (
        candidates.join(named_parties.alias("x"), F.expr("a = x.party"))
        .join(named_parties.alias("y"), F.expr("b = y.party"))
        .select(
            "a",
            "b",
            F.when(same_anchor == 0, F.expr("IF(y.birthdate IS NULL, b, a)")).alias(
                "unanchored"
            ),
            F.floor(rarity).alias("rarity"),
            indicator("x.name != y.name").alias("misspelt"),
            indicator("x.gender = y.gender").alias("same_gender"),
            indicator("x.gender != y.gender").alias("other_gender"),
        )
    )


def match_parties(parties: DataFrame, party_count: int) -> DataFrame:
    """Return probable matches ``a``, ``b`` among the parties output by ``with_frequencies``.

    A party matched on name alone keeps only its best match, so it cannot transitively link
    people with the same name but different birth dates.
    """
    named_parties = parties.filter(F.col("name").isNotNull())
    features = materialize(
        _compute_match_features(
            _generate_candidate_pairs(named_parties), named_parties, party_count
        )
    )
    probability = fit(features, party_count).probability(*map(F.col, MATCH_FEATURES))
    matches = features.withColumn("probability", probability).filter(
        probability >= MATCH_THRESHOLD
    )
    name_only_matches = matches.filter(F.col("unanchored").isNotNull())
    best_name_matches = first_per_key(
        name_only_matches, ["unanchored"], [F.desc("probability"), "a", "b"]
    )
    return (
        matches.filter(F.col("unanchored").isNull())
        .union(best_name_matches)
        .select("a", "b")
    )

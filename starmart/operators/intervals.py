"""Validity periods for versioned rows, and an as-of join that selects a version by date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_on
from starmart.operators.ordering import lead_within
from starmart.scratch import materialize, materialize_with_metrics

MAX_PERIODS_PER_PAGE = 64


def add_end_date(
    df: DataFrame,
    key: Column,
    start_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the day before the key's next version starts; null if there is none or it is undated.

    Versions are ordered by ``start_col``, then ``tiebreakers``, nulls first. Null keys form a
    single group.
    """
    day_before = F.date_sub(F.col(start_col).cast("date"), 1)
    return lead_within(df, key, [start_col, *tiebreakers], day_before, output_col)


def build_validity_periods(
    versions: DataFrame, key: Column, start_col: str, values: Sequence[str]
) -> DataFrame:
    """Build the validity period, ``_from`` to ``_to``, of each ``_version`` of a ``_key``.

    Both bounds are inclusive, and the last period is open-ended. Versions with the same start date
    are deduplicated by keeping the greatest ``values``, so a key has at most one period per day.
    """
    next_start = F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
    return (
        versions.filter(key.isNotNull() & F.col(start_col).isNotNull())
        .groupBy(key.alias("_key"), F.col(start_col).alias("_from"))
        .agg(F.max(F.struct(*values)).alias("_version"))
        .withColumn("_to", F.date_sub(next_start, 1))
    )


def join_as_of(
    df: DataFrame, key: Column, as_of: Column, periods: DataFrame
) -> DataFrame:
    """Add the values of the version valid on ``as_of``, or nulls if there is none.

    ``periods`` comes from ``build_validity_periods``. An equi-join compares each row with the
    periods of its key. Keys with long histories are also joined on date buckets (pages), so that
    no row is compared with more than ``MAX_PERIODS_PER_PAGE`` periods.
    """
    window = Window.partitionBy("_key")
    extent = F.struct(
        F.min("_from").over(window).alias("first"),
        F.max("_from").over(window).alias("last"),
    )
    has_long_history = F.count("*").over(window) > MAX_PERIODS_PER_PAGE
    pages = F.explode(F.sequence(_page(F.col("_from")), _page(F.col("_to"))))
    paged, metrics = materialize_with_metrics(
        periods.withColumn("_extent", F.when(has_long_history, extent)).withColumn(
            "_page", pages
        ),
        long_periods=F.count("_extent"),
    )

    probes = df.withColumn("_wanted", key)
    is_expired = F.coalesce(F.col("_to") < as_of, F.lit(False))
    condition = F.expr("_wanted = _key") & (F.col("_from") <= as_of) & ~is_expired
    if metrics["long_periods"]:
        extents = paged.filter("_from = _extent.first AND _page = 0").select(
            "_key", "_extent"
        )
        probes = join_on(probes, key, materialize(extents), F.col("_key"), "left").drop(
            "_key"
        )
        condition &= _page(as_of) == F.col("_page")
    return probes.join(paged.drop("_extent"), condition, "left").select(
        *df.columns, "_version.*"
    )


def _page(day: Column) -> Column:
    """Return a date's page within the key's ``_extent``. A null end date maps to the last page."""
    offset_days = F.datediff(F.least(day, F.col("_extent.last")), "_extent.first")
    return F.coalesce(F.floor(offset_days / MAX_PERIODS_PER_PAGE), F.lit(0))

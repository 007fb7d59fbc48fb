"""Production mixture configuration: the source-to-domain mapping and target weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.mixing import MixtureLevel, MixtureRecipe, mix, word_count

# Unlisted sources default to the web domain.
SOURCES_BY_DOMAIN = {
    "books": ["src10", "src11", "src12", "src13", "src14"],
    "science": ["src15", "src16", "src17", "src18", "src19"],
}
PRODUCTION_RECIPE = MixtureRecipe(
    levels=[
        MixtureLevel("domain", {"web": 0.5, "books": 0.3, "science": 0.2}),
        MixtureLevel(
            "lang", {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, default=0.05
        ),
        MixtureLevel("source"),
    ],
    max_epochs=2,
)


def build_production_mixture(docs: DataFrame) -> DataFrame:
    """Add ``domain`` to documents with ``lang`` and ``source``, then apply ``PRODUCTION_RECIPE``."""
    domain_cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    ]
    return mix(
        docs.withColumn("domain", F.coalesce(*domain_cases, F.lit("web"))),
        PRODUCTION_RECIPE,
        word_count(),
    )

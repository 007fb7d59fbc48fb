"""Build a training mixture from raw documents using five ``starmart.llm`` stages.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. See the
operators' docstrings for how nulls, duplicates, long texts and empty tables are handled.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import decontaminate
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.quality import fit_quality_model, is_held_out, filter_by_quality_score
from starmart.llm.queries import read_table
from starmart.llm.recipes import build_production_mixture
from starmart.llm.secret_scan import fit_secret_model, label_findings, redact_secrets
from starmart.scratch import materialize
from starmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Without labels, only documents with no words are dropped."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality_score(docs, fit_quality_model(docs, train_labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since the answer often appears nearby."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_hit_share=0)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``."""
    return redact_secrets(
        docs, fit_secret_model(label_findings(docs)), length="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target weights and add an ``epoch`` column."""
    return build_production_mixture(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

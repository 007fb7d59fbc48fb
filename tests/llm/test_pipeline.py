"""Pipeline tests on a corpus with injected defects. Junk text and credentials are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm.queries import read_table
from starmart.scratch import materialize
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import make_arrow_table

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}
JUNK = range(200, 240)
COPY = 300
NEAR_COPY = 301
QUOTING = 302
LEAKY = 303
LONG = 304
BLANK = 305


def write_tables(directory, **rows_by_table: list) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture
def planted_dir(tmp_path) -> str:
    rng = Random(15)
    texts = {doc_id: generate_text(rng, rng.randint(10, 40)) for doc_id in range(120)}
    question = generate_text(rng, 3)
    texts |= {doc_id: generate_text(rng, 20).replace(" ", "## ") for doc_id in JUNK}
    texts |= {
        COPY: texts[0],
        NEAR_COPY: texts[1] + " Indeed.",
        QUOTING: f"{generate_text(rng, 20)} {question.upper()[:2]}{question[2:]}",
        LEAKY: f"{generate_text(rng, 40)} password=abcd1234efgh",
        LONG: generate_text(rng, 3_000),
        BLANK: None,
        None: generate_text(rng, 20),
    }
    documents = [
        (
            doc_id,
            text,
            rng.choice(["en", "de", None]),
            rng.choice(["src0", "src11", None]),
            None,
        )
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK))
        for doc_id in texts
        if doc_id not in [*JUNK[::2], BLANK]
    ]
    return write_tables(
        tmp_path,
        documents=documents + documents[:3],
        labels=labels,
        benchmark=[(1, question), (2, None)],
    )


def test_each_stage_removes_or_redacts_only_expected_documents(spark, planted_dir):
    docs_df = with_conflicting_columns(read_table(spark, planted_dir, "documents"))
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [[*JUNK, BLANK], [COPY, NEAR_COPY], [QUOTING], []]
    for (_, stage), dropped_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        before = dict(docs_df.select("doc_id", "text").collect())
        result_df = materialize(stage(spark, docs_df, planted_dir))
        after = dict(result_df.select("doc_id", "text").collect())
        assert (
            result_df.dtypes == docs_df.dtypes
            and before.keys() - after.keys() == set(dropped_ids)
        )
        assert {doc_id for doc_id in after if after[doc_id] != before[doc_id]} == (
            set() if dropped_ids else {LEAKY}
        )
        docs_df = result_df
    assert after[LEAKY].endswith("password=[SECRET]") and docs_df.count() == len(after)
    assert docs_df.select("doc_id", "n_chars").dropna().collect() == [
        (LEAKY, len(after[LEAKY]))
    ]

    mixed_rows = mixing_stage(spark, docs_df, planted_dir).collect()
    assert all(row.text == after[row.doc_id] for row in mixed_rows)
    assert {row.epoch for row in mixed_rows} == {0, 1}


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result_df.isEmpty()
    assert result_df.columns == [
        *TABLE_SCHEMAS["documents"],
        "domain",
        "epoch",
        "n_tokens",
    ]

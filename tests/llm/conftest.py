from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import documents


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture
def docs_of(spark) -> Callable[[list], DataFrame]:
    """Return a factory for documents from texts or (id, text) pairs, with conflicting columns."""
    return lambda rows: documents(spark, rows)

"""Check query results when stages are retried mid-job, as happens after executor loss."""

import pytest

from starmart.catalog import QUERIES
from tests.support import to_multiset, run_reference_sql


@pytest.mark.parametrize("name", ["fact_sales", "load_silver", "product_abc_classes"])
def test_stage_retries_do_not_drop_or_duplicate_rows(
    spark, sample_dir, struck_stages, name
):
    result = to_multiset(QUERIES[name](spark, sample_dir))
    assert result == to_multiset(run_reference_sql(f"FROM {{{name}}}", sample_dir))
    tracker = spark.sparkContext.statusTracker()
    assert any(
        tracker.getStageInfo(stage_id).currentAttemptId
        for stage_id in list(struck_stages)
    )

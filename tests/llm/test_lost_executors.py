"""Test that job results are unchanged when shuffle files are lost, simulating executor loss."""

import pytest

from lapsecast.llm import queries
from tests.support import assert_same_rows, losing_executor_data, sample_dir

JOBS = [
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.deduplicated_texts,
    queries.similar_documents,
    queries.token_files,
    queries.source_mix,
    queries.secret_spans,
    queries.quality_verdicts,
]


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_executor_loss(spark, job):
    with losing_executor_data(spark):
        recovered_result = job(spark, sample_dir("sf0.01")).toArrow()
    assert_same_rows(recovered_result, job(spark, sample_dir("sf0.01")))

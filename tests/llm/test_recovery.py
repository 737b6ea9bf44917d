"""Check that results that depend on sorting or row numbering are deterministic under stage retries."""

import pytest

from docketry.llm.queries import packed_documents, source_mix, token_file_contents
from tests.support import losing_shuffles, collect_row_counts


@pytest.mark.parametrize("query", [packed_documents, source_mix, token_file_contents])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample, query):
    expected = collect_row_counts(query(spark, sample))
    with losing_shuffles(spark):
        assert collect_row_counts(query(spark, sample)) == expected

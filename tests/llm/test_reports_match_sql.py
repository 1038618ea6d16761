import pytest

from tabloom.llm import plain_sql, queries
from tests.support import assert_same_rows, collect_rows, run_sql, sample_dir


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_duplicates, plain_sql.EXACT_DUPLICATES_SQL),
        (queries.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicate_groups, plain_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact_duplicates", "benchmark_contamination", "near_duplicate_groups"],
)
def test_report_on_the_sample_corpus_matches_sql(spark, report, statement):
    result_df = report(spark, sample_dir("sf0.01"))
    columns, expected = run_sql(sample_dir("sf0.01"), statement)
    assert result_df.columns == columns
    assert_same_rows(collect_rows(result_df), expected)

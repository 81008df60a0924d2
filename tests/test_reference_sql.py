"""Every job that has reference SQL returns the same rows as the SQL, on two inputs."""

import pytest

from creditlens.plans import reference_sql
from creditlens.plans.registry import JOBS
from tests.oracle import assert_matches_sql

SURVEY_JOBS_TESTED_ELSEWHERE = {
    "validate_survey", "quarantine_invalid_responses", "null_counts", "duplicate_rows", "range_violations",
    "domain_violations", "drop_incomplete_responses", "label_at_least", "label_above", "class_distribution",
    "describe_numeric", "correlation_matrix", "late_arrival_report", "preview_rows", "add_row_id",
    "sample_for_explanation", "stratified_folds", "split_train_test", "export_cleaned_survey", "upsert_current_survey",
}
NAMES = [n for n in reference_sql.names() if n in JOBS and n not in SURVEY_JOBS_TESTED_ELSEWHERE]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, reference_sql.load(name))

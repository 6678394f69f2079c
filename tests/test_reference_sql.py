"""Every job that has reference SQL returns what the SQL returns."""

import pytest

from tabml.plans import survey_exports, report, scored_metrics as S, survey_features as F, survey_ingest as I, survey_insights as N, survey_profile as P

from duck import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (N.model_errors_by_segment, N.MODEL_ERRORS_BY_SEGMENT_SQL),
        (survey_exports.export_drift_check, survey_exports.EXPORT_DRIFT_CHECK_SQL),
        (P.survey_null_counts, P.SURVEY_NULL_COUNTS_SQL),
        (P.survey_duplicate_count, P.SURVEY_DUPLICATE_COUNT_SQL),
        (P.repeated_respondents, P.REPEATED_RESPONDENTS_SQL),
        (P.latest_submissions, P.LATEST_SUBMISSIONS_SQL),
        (P.sigma_outlier_filter, P.SIGMA_OUTLIER_FILTER_SQL),
        (S.metrics_report, S.METRICS_REPORT_SQL),
        (N.threshold_sweep, N.THRESHOLD_SWEEP_SQL),
        (N.feature_drift_by_month, N.FEATURE_DRIFT_BY_MONTH_SQL),
        (F.feature_prep_fit_apply, F.FEATURE_PREP_FIT_APPLY_SQL),
        (I.survey_csv_ingest, I.SURVEY_CSV_INGEST_SQL),
        (I.survey_csv_quarantine, I.SURVEY_CSV_QUARANTINE_SQL),
    ],
)
def test_odd_rows_match_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)

"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabml.plans import (
    classifiers,
    model_differences,
    report,
    scored_metrics,
    segment_drivers,
    survey_cleaning,
    survey_exports,
    survey_features,
    survey_ingest,
    survey_insights,
    survey_profile,
    survey_store,
    training_gains,
)
from tabml.streaming import csv_ingest, survey_streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    survey_profile,
    survey_features,
    classifiers,
    scored_metrics,
    report,
    survey_ingest,
    survey_insights,
    survey_cleaning,
    survey_exports,
    survey_store,
    training_gains,
    segment_drivers,
    model_differences,
    csv_ingest,
    survey_streams,
]

_JOB_NAMES = {
    survey_profile: [
        "survey_row_count", "survey_drop_columns", "numeric_feature_select", "label_last_layout",
        "survey_distinct_rows", "survey_duplicate_count", "duplicate_row_groups", "survey_null_counts",
        "satisfaction_class_balance", "satisfaction_label_index", "feature_stddev", "feature_sigma_bounds",
        "feature_sigma_bounds_legacy", "feature_min_max", "feature_outlier_counts", "column_profile_summary",
        "survey_preview", "sigma_outlier_filter", "sigma_outlier_filter_legacy", "valid_range_filter",
        "outlier_sql_view_query", "repeated_respondents", "latest_submissions", "survey_dedupe", "survey_profile_report",
    ],
    survey_features: [
        "minmax_scale_features", "minmax_scale_train_fit", "scaled_value_rounding", "survey_preprocess",
        "feature_vector_assemble", "keyed_train_test_split", "random_train_test_split", "split_class_balance",
        "feature_prep_fit_apply",
    ],
    classifiers: [
        "classifier_comparison", "classifier_comparison_raw", "classifier_comparison_cleaned",
        "classifier_comparison_train_fitted", "order_line_status_comparison", "classifier_tuning",
        "naive_bayes_minimum_slice", "naive_bayes_train", "logistic_regression_train",
        "logistic_regression_scores", "linear_svm_train", "decision_tree_train", "score_test_rows",
    ],
    scored_metrics: [
        "confusion_matrix", "binary_counts_by_model", "accuracy_by_model", "error_rate_by_model",
        "sensitivity_by_model", "specificity_by_model", "class_precision_by_model", "class_recall_by_model",
        "class_f1_by_model", "weighted_precision_by_model", "weighted_recall_by_model", "weighted_f1_by_model",
        "cohen_kappa_by_model", "roc_auc_exact", "roc_auc_binned", "roc_curve_points", "metrics_report",
        "legacy_report_parity",
    ],
    report: ["classifier_report_write"],
    survey_ingest: ["survey_csv_ingest", "survey_csv_quarantine", "survey_csv_schema_inference"],
    survey_insights: [
        "feature_correlation", "satisfaction_by_segment", "satisfaction_by_flight", "score_calibration",
        "late_submission_profile", "tree_feature_importance", "model_agreement", "rating_not_applicable_share",
        "feature_drift_by_month", "threshold_sweep", "model_errors_by_segment",
    ],
    survey_cleaning: ["survey_clean_table"],
    survey_exports: ["export_satisfaction_scoring", "export_drift_check", "survey_exports_to_report"],
    survey_store: ["survey_exports_merge"],
    training_gains: ["retraining_gain", "descriptive_columns_gain"],
    segment_drivers: ["satisfaction_drivers_by_segment"],
    model_differences: ["model_difference_intervals"],
    csv_ingest: ["survey_csv_incremental_ingest"],
    survey_streams: ["streaming_class_balance", "streaming_null_counts", "streaming_confusion_matrix"],
}


def jobs() -> dict[str, Job]:
    """Job name -> ``f(spark, data_dir)``."""
    return {name: getattr(module, name) for module in _MODULES for name in _JOB_NAMES[module]}

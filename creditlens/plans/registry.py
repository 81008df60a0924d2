"""All named jobs of the library, for the command line and the test suite."""

from __future__ import annotations

from creditlens.plans import applicants, backtest, history, models, preprocessing, profiles, sales, scores, survey, uploads

JOBS = {
    # survey responses
    "validate_survey": survey.validate_survey,
    "quarantine_invalid_responses": survey.quarantine_invalid_responses,
    "null_counts": survey.null_counts,
    "duplicate_rows": survey.duplicate_rows,
    "range_violations": survey.range_violations,
    "domain_violations": survey.domain_violations,
    "drop_incomplete_responses": survey.drop_incomplete_responses,
    "label_at_least": survey.label_at_least,
    "label_above": survey.label_above,
    "class_distribution": survey.class_distribution,
    "describe_numeric": survey.describe_numeric,
    "correlation_matrix": survey.correlation_matrix,
    "late_arrival_report": survey.late_arrival_report,
    "preview_rows": survey.preview_rows,
    "add_row_id": survey.add_row_id,
    "sample_for_explanation": survey.sample_for_explanation,
    "stratified_folds": survey.stratified_folds,
    "split_train_test": survey.split_train_test,
    "export_cleaned_survey": survey.export_cleaned_survey,
    "upsert_current_survey": survey.upsert_current_survey,
    # uploads
    "field_alias_map": uploads.field_alias_map,
    "upload_header_map": uploads.upload_header_map,
    "check_required_columns": uploads.check_required_columns,
    "check_numeric_text": uploads.check_numeric_text,
    "ingest_survey_uploads": uploads.ingest_survey_uploads,
    "reupload_detection": uploads.reupload_detection,
    "upload_quarantine_report": uploads.upload_quarantine_report,
    # business profiles
    "owner_age_years": profiles.owner_age_years,
    "business_tenure_years": profiles.business_tenure_years,
    "weekly_open_hours": profiles.weekly_open_hours,
    "inventory_turnover": profiles.inventory_turnover,
    "segment_one_hot": profiles.segment_one_hot,
    "segment_shares": profiles.segment_shares,
    "business_features": profiles.business_features,
    # sales
    "sale_time_parts": sales.sale_time_parts,
    "sales_rollup_numeric": sales.sales_rollup_numeric,
    "sales_rollup_categorical": sales.sales_rollup_categorical,
    "sales_amount_quantiles_approx": sales.sales_amount_quantiles_approx,
    "hot_seller_daily_share": sales.hot_seller_daily_share,
    "payment_mix_by_district": sales.payment_mix_by_district,
    "applicant_features": sales.applicant_features,
    "applicant_scores": applicants.applicant_scores,
    "features_as_of_score": history.features_as_of_score,
    "verify_declared_revenue": history.verify_declared_revenue,
    # score log
    "confusion_matrix": scores.confusion_matrix,
    "binary_metrics": scores.binary_metrics,
    "weighted_metrics": scores.weighted_metrics,
    "classification_report": scores.classification_report,
    "roc_curve": scores.roc_curve,
    "roc_auc": scores.roc_auc,
    "regression_metrics": scores.regression_metrics,
    "compare_models": scores.compare_models,
    "model_overview": scores.model_overview,
    "monthly_score_drift": scores.monthly_score_drift,
    "score_histogram": scores.score_histogram,
    "calibration_by_decile": scores.calibration_by_decile,
    "score_stability_index": scores.score_stability_index,
    "fair_lending_report": scores.fair_lending_report,
    "version_gain_test": scores.version_gain_test,
    "calibrate_scores": scores.calibrate_scores,
    # preprocessing and feature selection
    "preprocess_survey": preprocessing.preprocess_survey,
    "fitted_preprocessing_state": preprocessing.fitted_preprocessing_state,
    "impute_mean": preprocessing.impute_mean,
    "impute_category": preprocessing.impute_category,
    "standard_scale": preprocessing.standard_scale,
    "label_encode": preprocessing.label_encode,
    "inverse_transform": preprocessing.inverse_transform,
    "apply_saved_encoders": preprocessing.apply_saved_encoders,
    "prepare_for_scoring": preprocessing.prepare_for_scoring,
    "synthesize_pair_features": preprocessing.synthesize_pair_features,
    "pair_arithmetic_long": preprocessing.pair_arithmetic_long,
    "drop_target_correlated": preprocessing.drop_target_correlated,
    "top_features": preprocessing.top_features,
    "leaking_features": preprocessing.leaking_features,
    "select_k_best_mi": preprocessing.select_k_best_mi,
    # models
    "train_random_forest": models.train_random_forest,
    "train_logistic": models.train_logistic,
    "train_decision_tree": models.train_decision_tree,
    "train_gradient_boosting": models.train_gradient_boosting,
    "train_naive_bayes": models.train_naive_bayes,
    "train_mlp": models.train_mlp,
    "train_svm": models.train_svm,
    "train_kernel_svm": models.train_kernel_svm,
    "grid_search_cv": models.grid_search_cv,
    "score_new_responses": models.score_new_responses,
    "evaluate_held_out": models.evaluate_held_out,
    "predict_proba_all_classes": models.predict_proba_all_classes,
    "feature_manifest": models.feature_manifest,
    "persist_model": models.persist_model,
    # the whole run
    "backtest_by_month": backtest.backtest_by_month,
}

"""Check each job that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from modelward.plans import (
    deliveries,
    deliveries_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    fairness,
    fairness_sql,
    latency,
    latency_sql,
    releases,
    releases_sql,
    retrieval,
    retrieval_sql,
    scoring,
    scoring_sql,
    text,
    text_sql,
    training,
    training_sql,
)
from modelward.streaming import patients, patients_sql, scores, scores_sql
from modelward.streaming import retrieval as searches
from modelward.streaming import retrieval_sql as searches_sql
from tests.support.compare import assert_same_rows
from tests.support.datasets import JobContext, generate_edge_case_tables, write_tables

REFERENCE_SQL_BY_JOB = {
    training.stratified_split: training_sql.STRATIFIED_SPLIT,
    training.prepared_features: training_sql.PREPARED_FEATURES,
    scoring.score_with_saved_models: scoring_sql.SAVED_MODEL_SCORES,
    scoring.saved_model_audit: scoring_sql.SAVED_MODEL_AUDIT,
    scoring.export_predictions_csv: scoring_sql.CURRENT_PREDICTIONS,
    scoring.merge_late_outcomes: scoring_sql.MERGED_OUTCOMES,
    evaluation.logged_model_metrics: evaluation_sql.LOGGED_MODEL_METRICS,
    evaluation.corrected_model_metrics: evaluation_sql.CORRECTED_MODEL_METRICS,
    evaluation.rolling_model_auc: evaluation_sql.ROLLING_MODEL_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLD,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.model_agreement: evaluation_sql.MODEL_AGREEMENT,
    evaluation.top_risk_patients: evaluation_sql.TOP_RISK_PATIENTS,
    fairness.logged_fairness_report: fairness_sql.LOGGED_FAIRNESS_REPORT,
    fairness.cohort_label_rates: fairness_sql.COHORT_LABEL_RATES,
    fairness.intersectional_rates: fairness_sql.INTERSECTIONAL_RATES,
    fairness.attribute_fairness_gaps: fairness_sql.ATTRIBUTE_FAIRNESS_GAPS,
    fairness.fairness_threshold_sweep: fairness_sql.FAIRNESS_THRESHOLD_SWEEP,
    fairness.equal_opportunity_thresholds: fairness_sql.EQUAL_OPPORTUNITY_THRESHOLDS,
    fairness.site_scorecard: fairness_sql.SITE_SCORECARD,
    drift.drift_report: drift_sql.DRIFT_REPORT,
    drift.snapshot_feature_profile: drift_sql.SNAPSHOT_FEATURE_PROFILE,
    drift.feature_quantile_shift: drift_sql.FEATURE_QUANTILE_SHIFT,
    drift.drift_histograms: drift_sql.DRIFT_HISTOGRAMS,
    drift.feature_psi_bands: drift_sql.FEATURE_PSI_BANDS,
    drift.site_feature_drift: drift_sql.SITE_FEATURE_DRIFT,
    drift.site_label_drift: drift_sql.SITE_LABEL_DRIFT,
    drift.score_drift: drift_sql.SCORE_DRIFT,
    retrieval.retrieval_report: retrieval_sql.RETRIEVAL_REPORT,
    retrieval.embedding_profile: retrieval_sql.EMBEDDING_PROFILE,
    retrieval.normalize_vectors: retrieval_sql.NORMALIZED_VECTORS,
    retrieval.similarity_join: retrieval_sql.SIMILAR_PAIRS,
    retrieval.ground_truth_neighbours: retrieval_sql.GROUND_TRUTH_NEIGHBOURS,
    retrieval.question_context: retrieval_sql.QUESTION_CONTEXT,
    retrieval.judgement_audit: retrieval_sql.JUDGEMENT_AUDIT,
    retrieval.recall_curve: retrieval_sql.RECALL_CURVE,
    retrieval.tie_aware_recall: retrieval_sql.TIE_AWARE_RECALL,
    retrieval.judged_document_ranks: retrieval_sql.JUDGED_DOCUMENT_RANKS,
    latency.latency_report: latency_sql.LATENCY_REPORT,
    latency.latency_by_run: latency_sql.LATENCY_BY_RUN,
    text.tfidf_weights: text_sql.TFIDF_WEIGHTS,
    text.tfidf_retrieval: text_sql.TFIDF_RETRIEVAL,
    deliveries.file_manifest: deliveries_sql.FILE_MANIFEST,
    deliveries.verify_mirror_files: deliveries_sql.MIRROR_STATUS,
    deliveries.locate_mirror_damage: deliveries_sql.DAMAGED_RANGES,
    deliveries.dataset_summary: deliveries_sql.DATASET_SUMMARY,
    releases.export_table_file: releases_sql.GUIDES_FILE,
    releases.unpack_dataset_files: releases_sql.UNPACKED_FILES,
    patients.stream_score_patients: patients_sql.DISCHARGE_SCORES,
    patients.stream_drift_monitor: patients_sql.WEEKLY_DRIFT,
    scores.stream_model_metrics: scores_sql.DAILY_MODEL_METRICS,
    scores.stream_fairness_monitor: scores_sql.FAIRNESS_WINDOWS,
    scores.stream_latest_risk: scores_sql.LATEST_RISK,
    scores.stream_outcome_matching: scores_sql.MATCHED_OUTCOMES,
    searches.stream_query_retrieval: searches_sql.QUERY_HITS,
    searches.stream_corpus_neighbours: searches_sql.NEIGHBOUR_LISTS,
}


def run_jobs(case: JobContext, request: pytest.FixtureRequest) -> dict:
    """Run the selected tests' jobs concurrently, since a single job on small tables leaves cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
        return {
            job: pool.submit(lambda job: case.run(job).toArrow(), job) for job in jobs
        }


@pytest.fixture(scope="module")
def results(case, request):
    return run_jobs(case, request)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir, request):
    return run_jobs(JobContext(spark, empty_dir), request)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(case, results, job):
    expected = case.sql(REFERENCE_SQL_BY_JOB[job])
    assert expected
    assert_same_rows(results[job].result(), expected)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql_on_empty_tables(
    spark, empty_dir, empty_results, job
):
    assert_same_rows(
        empty_results[job].result(),
        JobContext(spark, empty_dir).sql(REFERENCE_SQL_BY_JOB[job]),
    )


@pytest.mark.parametrize(
    ("emptied", "job"),
    [
        ("patients", drift.drift_report),
        ("patients", patients.stream_drift_monitor),
        ("patients_shifted", drift.drift_histograms),
        ("patients_shifted", drift.feature_psi_bands),
        ("doc_vectors", retrieval.retrieval_report),
        ("doc_vectors", retrieval.ground_truth_neighbours),
        ("doc_vectors", retrieval.judged_document_ranks),
        ("doc_vectors", retrieval.tie_aware_recall),
        ("qa_pairs", retrieval.recall_curve),
        ("saved_models", scoring.score_with_saved_models),
        ("sites", fairness.attribute_fairness_gaps),
    ],
)
def test_job_matches_reference_sql_with_one_empty_table(spark, tmp_path, emptied, job):
    case = JobContext(
        spark, write_tables(tmp_path, generate_edge_case_tables() | {emptied: []})
    )
    assert_same_rows(case.run(job), case.sql(REFERENCE_SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", [drift.score_drift, retrieval.judgement_audit])
def test_job_matches_reference_sql_with_aqe_and_ansi_disabled(spark, odd_dir, job):
    case = JobContext(spark.newSession(), odd_dir)
    case.spark.conf.set("spark.sql.adaptive.enabled", False)
    case.spark.conf.set("spark.sql.ansi.enabled", False)
    assert_same_rows(case.run(job), case.sql(REFERENCE_SQL_BY_JOB[job]))

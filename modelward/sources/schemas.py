"""Schemas of the input tables."""

from collections.abc import Sequence

# The classifier's name, its features in model order, its label, and the protected attribute.
MODEL_NAME = "readmission"
FEATURES = (
    "age",
    "bmi",
    "systolic_bp",
    "diastolic_bp",
    "hba1c",
    "prior_admissions",
    "smoker",
    "sex",
    "sdoh_index",
    "notes_length",
)
LABEL = "readmitted_30d"
PROTECTED_ATTRIBUTE = "smoker"

# Features monitored for drift, and the subset that is median-imputed before binning.
MONITORED_FEATURES = ("age", "bmi", "systolic_bp", "hba1c")
MEDIAN_IMPUTED_FEATURES = ("hba1c",)

PATIENT_SCHEMA = {
    "patient_id": "bigint",
    "age": "int",
    "bmi": "double",
    "systolic_bp": "int",
    "diastolic_bp": "int",
    "hba1c": "double",
    "prior_admissions": "int",
    "smoker": "int",
    "sex": "int",
    "sdoh_index": "double",
    "notes_length": "int",
    "readmitted_30d": "int",
}
PATIENT_BINARY_COLUMNS = ("smoker", "sex", "readmitted_30d")
PATIENT_NULLABLE_COLUMNS = ("hba1c", "sdoh_index")

PREDICTION_SCHEMA = {
    "patient_id": "bigint",
    "y_true": "int",
    "y_score": "double",
    "y_pred": "int",
}

# Tables whose values may contain newlines.
FREE_TEXT_TABLES = ("guide_docs", "qa_pairs", "sites")

TABLE_SCHEMAS = {
    "patients": {**PATIENT_SCHEMA, "site_id": "bigint"},
    "patients_shifted": {
        **PATIENT_SCHEMA,
        "site_id": "bigint",
        "discharged_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "score_log": {
        "score_id": "bigint",
        "model_name": "string",
        "patient_id": "bigint",
        "site_id": "bigint",
        "y_true": "int",
        "y_score": "double",
        "scored_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "outcome_reports": {
        "report_id": "bigint",
        "patient_id": "bigint",
        "readmitted_30d": "int",
        "reported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "sites": {"site_id": "bigint", "site_name": "string", "district": "string"},
    "saved_models": {
        "model_name": "string",
        "term": "string",
        "train_median": "double",
        "train_mean": "double",
        "train_scale": "double",
        "coefficient": "double",
    },
    "guide_docs": {"doc_id": "bigint", "title": "string", "text": "string"},
    "doc_vectors": {"doc_id": "bigint", "embedding": "array<float>"},
    "qa_pairs": {
        "q_id": "bigint",
        "question": "string",
        "answer": "string",
        "gt_doc_ids": "string",
    },
    "query_vectors": {"q_id": "bigint", "embedding": "array<float>"},
    "retrieval_timings": {
        "batch_id": "bigint",
        "run_id": "bigint",
        "backend": "string",
        "n_queries": "int",
        "elapsed_ms": "double",
        "started_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "dataset_files": {
        "file_id": "bigint",
        "store": "string",
        "file_path": "string",
        "payload": "binary",
        "delivered_at": "timestamp_ntz",
    },
}


def get_column_types(
    table: str, columns: Sequence[str] | None = None
) -> dict[str, str]:
    """Return the data types of a table's ``columns`` (all by default), keyed by column name."""
    return {
        name: TABLE_SCHEMAS[table][name] for name in columns or TABLE_SCHEMAS[table]
    }

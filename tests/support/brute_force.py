"""Single-machine reference implementations of the jobs, written from their definitions."""

import csv
import hashlib
import io
import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex

from modelward.sources.schemas import FEATURES, LABEL, PATIENT_SCHEMA


class Model(NamedTuple):
    medians: pd.Series
    means: pd.Series
    scales: pd.Series
    weights: np.ndarray

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        scaled = (
            replace_inf_with_nan(df[self.means.index]).fillna(self.medians) - self.means
        ) / self.scales
        return sigmoid(
            (scaled * self.weights[:-1]).sum(axis=1).to_numpy() + self.weights[-1]
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def replace_inf_with_nan(values: pd.DataFrame | pd.Series) -> pd.DataFrame | pd.Series:
    return values.astype(float).replace([np.inf, -np.inf], np.nan)


def sort_by_digest(patients_df: pd.DataFrame) -> pd.DataFrame:
    labeled_df = patients_df[patients_df[LABEL].isin([0, 1])]
    digests = [
        hashlib.sha256(f"42:{patient_id}".encode()).digest()
        for patient_id in labeled_df.patient_id
    ]
    return labeled_df.assign(digest=digests).sort_values("digest")


def minimise_log_loss(
    x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised log loss using a fixed Hessian bound (slow, but cannot overshoot)."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    inverse_bound = np.linalg.inv((x.T * sample_weights) @ x / 4 + penalty)
    weights = np.zeros(x.shape[1])
    for _ in range(100_000):
        step = inverse_bound @ (
            x.T @ (sample_weights * (sigmoid(x @ weights) - y)) + penalty @ weights
        )
        weights -= step
        if np.abs(step).max() < 1e-13:
            return weights
    raise AssertionError("no convergence")


def fit(
    train_df: pd.DataFrame, features=FEATURES, balanced: bool = True, C: float = 1.0
) -> Model:
    train_df = train_df[train_df[LABEL].isin([0, 1])]
    x = replace_inf_with_nan(train_df[list(features)])
    y = train_df[LABEL].to_numpy(int)
    medians = x.apply(lambda values: values.dropna().median()).fillna(0)
    x = x.fillna(medians)
    scales = x.std(ddof=0).where(x.nunique() > 1, 1)
    sample_weights = C * (
        len(y) / (2 * np.bincount(y))[y] if balanced else np.ones(len(y))
    )
    weights = minimise_log_loss(((x - x.mean()) / scales).to_numpy(), y, sample_weights)
    return Model(medians, x.mean(), scales, weights)


def pairwise_win_matrix(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compare positives (rows) with negatives (columns): 1 if higher, 0.5 if tied, 0 if lower."""
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def compute_metrics(labels, scores, *metric_names: str) -> dict:
    labels = np.asarray(labels, int)
    scores = np.asarray(scores)
    predictions = scores >= 0.5
    wins = pairwise_win_matrix(labels, scores)
    metrics = {
        "n_rows": len(labels),
        "roc_auc": wins.mean() if wins.size else None,
        "f1": 2
        * (predictions * labels).sum()
        / max(predictions.sum() + labels.sum(), 1),
        "brier": ((scores - labels) ** 2).mean(),
        "confusion_matrix": np.bincount(2 * labels + predictions, minlength=4)
        .reshape(2, 2)
        .tolist(),
        "positive_rate": predictions.mean(),
        "label_rate": labels.mean(),
        "mean_score": scores.mean(),
        "max_score": scores.max(),
    }
    return {name: metrics[name] for name in metric_names}


def fairness(df: pd.DataFrame, scores: np.ndarray) -> dict:
    def positive_rate(mask: pd.Series) -> float:
        return (scores[mask] >= 0.5).sum() / max(mask.sum(), 1)

    positive_rates = [positive_rate(df.smoker == group) for group in (0, 1)]
    true_positive_rates = [
        positive_rate((df.smoker == group) & (df[LABEL] == 1)) for group in (0, 1)
    ]
    return {
        "demographic_parity_diff": np.ptp(positive_rates),
        "equal_opportunity_diff": np.ptp(true_positive_rates),
        **{
            f"positive_rate_smoker_{group}": rate
            for group, rate in enumerate(positive_rates)
        },
        **{
            f"tpr_smoker_{group}": rate
            for group, rate in enumerate(true_positive_rates)
        },
    }


def psi(
    baseline: pd.Series, current: pd.Series, edges, binned_only: bool = False
) -> float:
    proportions = []
    for sample in (replace_inf_with_nan(baseline), replace_inf_with_nan(current)):
        bin_counts = Counter(
            sum(value >= edge for edge in edges) for value in sample.dropna()
        )
        total = bin_counts.total() if binned_only else len(sample)
        proportions.append(
            [max(bin_counts[index] / total, 1e-6) for index in range(len(edges) + 1)]
        )
    return sum((q - p) * math.log(q / p) for p, q in zip(*proportions))


def extract_valid_vectors(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and matching matrix of the finite, 384-dimensional vectors."""
    pairs = [
        (key, np.array(vector or [], float)) for key, vector in map(dict.values, rows)
    ]
    valid = {
        key: vector
        for key, vector in pairs
        if np.isfinite(vector).sum() == len(vector) == 384
    }
    return np.array(sorted(valid)), np.array([valid[key] for key in sorted(valid)])


def unit(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 1e-9, norms, np.inf)


def compute_exact_embeddings(
    docs: list, questions: list, rank: int = 258
) -> tuple[np.ndarray, ...]:
    """Return singular values, document vectors and question vectors from a dense TF-IDF SVD."""
    token_pattern = regex.compile(r"[\p{L}\p{N}]{2,}")
    term_counts = [
        Counter(token_pattern.findall((text or "").lower()))
        for text in docs + questions
    ]
    doc_frequencies = Counter(
        term for counts in term_counts[: len(docs)] for term in counts
    )
    idf = np.log((1 + len(docs)) / (1 + np.array(list(doc_frequencies.values())))) + 1
    tf = pd.DataFrame(term_counts, columns=list(doc_frequencies), dtype=float).fillna(0)
    tfidf = unit(tf.to_numpy() * idf)
    _, singular_values, components = np.linalg.svd(
        tfidf[: len(docs)], full_matrices=False
    )
    rank = min(rank, (singular_values >= 1e-6 * singular_values[0]).sum())
    embeddings = unit(tfidf @ components[:rank].T)
    return singular_values[:rank], embeddings[: len(docs)], embeddings[len(docs) :]


def delivered(files: list[dict], suffix: str) -> list[dict]:
    return [
        f for f in files if f["store"] == "origin" and f["file_path"].endswith(suffix)
    ]


def parse_csv_lines(payload: bytes) -> list[list[str]]:
    lines = re.split(r"\r?\n", payload.decode("utf-8-sig", "replace"))
    return [next(csv.reader([line])) for line in lines if line]


def parse_patient_records(file: dict) -> list[dict | None]:
    """Parse a file's patient records in order, with None in place of each invalid record."""
    header, *lines = parse_csv_lines(file["payload"]) or [[]]
    records = []
    for fields in lines:
        try:
            raw_record = dict(zip(header, fields, strict=True))
            records.append(
                {
                    name: _parse_field(name, raw_record[name].strip(" "))
                    for name in PATIENT_SCHEMA
                }
            )
        except (ValueError, KeyError):
            records.append(None)
    return records


def _parse_field(name: str, text: str) -> int | float | None:
    if name in ("hba1c", "sdoh_index") and text in ("", "NA", "NaN"):
        return None
    dtype = PATIENT_SCHEMA[name]
    value = float(text) if dtype == "double" else int(text)
    limit = {"double": math.inf, "int": 2**31, "bigint": 2**63}[dtype]
    is_flag = name in ("smoker", "sex", LABEL)
    if (
        text.strip("0123456789+-.eE")
        or abs(value) >= limit
        or is_flag
        and value not in (0, 1)
    ):
        raise ValueError(text)
    return value


def load_embedding_matrix(file: dict) -> np.ndarray | None:
    try:
        matrix = np.load(io.BytesIO(file["payload"]))
    except Exception:
        return None
    return (
        matrix
        if matrix.shape[1:] == (384,) and matrix.dtype.str[1:] in ("f4", "f8")
        else None
    )

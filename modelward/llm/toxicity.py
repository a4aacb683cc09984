"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon behind the features is learned from the labelled texts, so it covers languages and
slang that a fixed list would miss. To prevent target leakage, which would make the trees rely too
heavily on the lexicon, each training text is featurized with a lexicon fitted on the other folds.
The calibrator is likewise fitted only on out-of-fold predictions.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import (
    blocks_of,
    list_column_to_matrix,
    runs,
    matrix_to_list_column,
)
from modelward.functions.sql import literal, named
from modelward.llm.boosting import (
    BoostedTrees,
    IsotonicCalibrator,
    fit_isotonic,
    fit_trees,
    logistic,
)
from modelward.llm.columns import column, sanitize_text, expand_struct
from modelward.llm.tokens import CHUNK_BYTES, apply_text_udf, split
from modelward.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    normalize_words,
    hash_terms,
    extract_toxicity_features,
)
from modelward.workspace import (
    scratch_scope,
    write_scratch_table,
    repartition_across_cores,
)

N_FOLDS = 5
MAX_TRAINING_ROWS = 200_000
THRESHOLD = 0.7

# A term enters the lexicon if its toxic rate closes at least _MIN_LIFT of the gap between the base
# rate and 1, and its log-likelihood ratio against the base rate is at least _MIN_EVIDENCE nats.
_MIN_LIFT = 0.5
_MIN_EVIDENCE = 6.0
# Weight of the uncalibrated score, blended in to break ties within a flat calibration step.
_TIE_BREAK_WEIGHT = 1e-3


class ToxicityModel(NamedTuple):
    """A fitted toxicity model, small enough to be serialized with every task."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        log_odds = self.trees.log_odds(extract_toxicity_features(texts, self.lexicon))
        calibrated = self.calibration.probabilities(log_odds)
        return (1 - _TIE_BREAK_WEIGHT) * calibrated + _TIE_BREAK_WEIGHT * logistic(
            log_odds
        )


def fit_toxicity(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on texts labelled 0 or 1; rows with any other label are ignored.

    The lexicon and trees are fitted on at most ``max_training_rows`` untruncated texts, sampled by
    hash so the result is independent of row order. The lexicon includes every term with enough
    evidence in that sample. Texts are deduplicated and labelled toxic if at least half of their
    copies are. If the input is empty or has no toxic rows, all scores are close to 0.
    """
    train_df = labelled_df.filter(column(label).isin(0, 1))
    train_df = train_df.select(
        *named(text=sanitize_text(text), label=column(label).cast("int"))
    )
    by_text = train_df.groupBy(F.xxhash64("text").alias("draw"))
    train_df = by_text.agg(*named(text="first(text)", label="int(avg(label) >= 0.5)"))
    with scratch_scope():
        train_df = write_scratch_table(
            train_df.selectExpr("*", f"int(pmod(draw, {N_FOLDS})) AS fold")
        )
        hashes_df = train_df.select("draw").orderBy("draw").limit(max_training_rows)
        train_df = repartition_across_cores(
            train_df.filter(F.col("draw") <= hashes_df.agg(F.max("draw")).first()[0])
        )
        *fold_lexicons, lexicon = _fit_lexicons(train_df)
        features, labels, folds = _build_training_arrays(train_df, fold_lexicons)

    oof_log_odds = np.zeros(len(labels))
    for fold, holdout in runs(folds):
        is_train = folds != fold
        oof_log_odds[holdout] = fit_trees(
            features[is_train], labels[is_train]
        ).log_odds(features[holdout])
    calibrator = fit_isotonic(oof_log_odds, labels)
    return ToxicityModel(lexicon, fit_trees(features, labels), calibrator)


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the text, which is never truncated, so identical texts get identical
    scores. NULL is scored as an empty string, whose features are all zero. Existing columns with
    the same names are replaced, and an empty input returns no rows.
    """

    def predict(texts: pa.Array) -> dict:
        scores = model.scores(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    fields = {"score": pa.float64(), "predicted": pa.int32()}
    return expand_struct(
        repartition_across_cores(docs_df),
        apply_text_udf(predict, fields, sanitize_text(text)),
    )


def _fit_lexicons(train_df: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by the lexicon fitted on all texts."""
    fold_stats = (
        train_df.groupBy("fold").agg(*named(n="count(*)", toxic="sum(label)")).collect()
    )
    evidence_exprs = []
    for holdout_fold in range(N_FOLDS + 1):
        train_stats = [row for row in fold_stats if row.fold != holdout_fold]
        base_rate = (sum(row.toxic for row in train_stats) + 0.5) / (
            sum(row.n for row in train_stats) + 1
        )
        n_toxic, n_texts = (
            f"sum(if(fold = {holdout_fold}, 0, {name}))"
            for name in ("n_toxic", "n_texts")
        )
        evidence_exprs.append(_log_likelihood_ratio_sql(n_toxic, n_texts, base_rate))

    counts_df = train_df.mapInArrow(
        _count_terms, "term bigint, fold int, n_toxic bigint, n_texts bigint"
    )
    terms_df = counts_df.groupBy("term").agg(
        *named(evidence=f"array({', '.join(evidence_exprs)})")
    )
    selected_terms = (
        terms_df.filter("array_max(evidence) > 0").toArrow().sort_by("term")
    )
    evidence_matrix = (
        pc.list_flatten(selected_terms["evidence"]).to_numpy().reshape(-1, N_FOLDS + 1)
    )
    return [
        Lexicon(selected_terms["term"].to_numpy(), evidence)
        for evidence in evidence_matrix.T
    ]


def _log_likelihood_ratio_sql(n_toxic: str, n_texts: str, base_rate: float) -> str:
    """Build SQL for a term's log-likelihood ratio against the base rate; 0 below the thresholds."""
    n_clean = f"({n_texts} - {n_toxic})"
    min_toxic_rate = base_rate + _MIN_LIFT * (1 - base_rate)
    llr = " + ".join(
        f"if({count} = 0, 0, {count} * (ln({count} / {n_texts}) - {literal(math.log(rate))}))"
        for count, rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    return f"if({n_toxic} >= {literal(min_toxic_rate)} * {n_texts} AND {llr} >= {_MIN_EVIDENCE}, {llr}, 0)"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency, pre-aggregated per block and fold."""
    for block in blocks_of(batches, 16 * CHUNK_BYTES):
        for fold, row_indices in runs(block["fold"].to_numpy()):
            for chunk in blocks_of([block.take(row_indices)], 4 * CHUNK_BYTES):
                words = split(chunk["text"])
                word_terms = hash_terms(normalize_words(words.vocabulary))
                terms, term_codes = np.unique(word_terms, return_inverse=True)
                pair_keys = np.sort(
                    (term_codes[:, words.codes] * len(chunk) + words.owners()).ravel()
                )
                term_indices, text_indices = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(chunk)
                )
                is_toxic = chunk["label"].to_numpy()[text_indices] == 1
                counts = {
                    "term": terms,
                    "fold": np.full(len(terms), fold, np.int32),
                    "n_toxic": np.bincount(
                        term_indices[is_toxic], minlength=len(terms)
                    ),
                    "n_texts": np.bincount(term_indices, minlength=len(terms)),
                }
                yield pa.record_batch(counts)


def _build_training_arrays(
    train_df: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """Collect the features, labels and folds of the training rows to the driver."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, 4 * CHUNK_BYTES):
            for fold, row_indices in runs(block["fold"].to_numpy()):
                fold_batch = block.take(row_indices)
                features = matrix_to_list_column(
                    extract_toxicity_features(fold_batch["text"], lexicons[fold])
                )
                yield fold_batch.drop_columns("text").append_column(
                    "features", features
                )

    schema = "draw bigint, label int, fold int, features array<double>"
    sample = train_df.mapInArrow(featurize, schema).toArrow().sort_by("draw")
    if len(sample) == 0:
        return np.zeros((0, len(FEATURE_NAMES))), np.zeros(0), np.zeros(0, np.int32)
    features = list_column_to_matrix(sample["features"].combine_chunks())
    return (
        features,
        sample["label"].to_numpy().astype(np.float64),
        sample["fold"].to_numpy(),
    )

"""Bootstrap standard errors of ROC-AUC and Brier score, without materialising resampled rows.

A resample is a multinomial draw of counts over the distinct scores. Each block of consecutive
scores draws its own counts. Shared seeds make the number of draws per block consistent without
coordination between tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelward.functions.sql import named
from modelward.operators.metrics import auc_from_score_counts, aggregate_by_score
from modelward.operators.ordering import running_totals
from modelward.operators.split import SEED
from modelward.workspace import checkpoint, get_shuffle_partitions

SCORES_PER_BLOCK = 4096


def bootstrap_errors(
    predictions: DataFrame,
    by: Sequence[str] = (),
    n_resamples: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``roc_auc`` and ``brier`` with standard errors from full-size resamples.

    Returns ``n_positive, n_negative, roc_auc, brier, auc_se, brier_se``. The draws depend only on
    the seed and the group's sorted scores, so results are reproducible under any partitioning.
    """
    score_counts = aggregate_by_score(predictions, by, level="1L", size="count(*)")
    ranked = running_totals(score_counts, by, ["y_score"], ["level", "size"])
    schema = StructType([score_counts.schema[name] for name in by]).toNullable()
    for name in ("block", "resample", "positives", "negatives"):
        schema.add(name, "long")
    schema.add("wins", "double").add("errors", "double")

    def resample_block(block: pa.Table) -> pa.Table:
        stats = _resample_block(block.sort_by("y_score"), n_resamples, seed)
        keys = block.select([*by, "block"]).take(np.zeros(n_resamples + 1, int))
        return pa.table({**dict(zip(keys.column_names, keys.columns)), **stats})

    # The score counts are small but expensive to resample, so use all shuffle partitions.
    block_stats = (
        ranked.withColumn("block", F.expr(f"level_before div {SCORES_PER_BLOCK}"))
        .repartition(get_shuffle_partitions(predictions.sparkSession), *by, "block")
        .groupBy(*by, "block")
        .applyInArrow(resample_block, schema)
    )
    # Treating a block as one score counts all pairs within it as ties; `surplus` corrects for that.
    resamples = auc_from_score_counts(
        checkpoint(block_stats).withColumnRenamed("block", "y_score"),
        [*by, "resample"],
        surplus="wins - double(positives) * negatives / 2",
        errors="errors",
    ).select(
        *by,
        "resample",
        *named(
            n_positive="positives",
            n_negative="negatives",
            roc_auc="roc_auc + try_divide(surplus, double(positives) * negatives)",
            brier="errors / (positives + negatives)",
        ),
    )
    observed_cols = ("n_positive", "n_negative", "roc_auc", "brier")
    return resamples.groupBy(*by).agg(
        *named(
            **{
                name: f"max({name}) FILTER (WHERE resample = 0)"
                for name in observed_cols
            },
            auc_se="stddev(roc_auc) FILTER (WHERE resample > 0)",
            brier_se="stddev(brier) FILTER (WHERE resample > 0)",
        )
    )


def _resample_block(
    block: pa.Table, n_resamples: int, seed: int
) -> dict[str, np.ndarray]:
    """Compute one block's partial sums for the observed rows (resample 0) and each resample."""
    scores = block["y_score"].to_numpy()
    observed = np.concatenate(
        [block["positives"].to_numpy(), block["negatives"].to_numpy()]
    )
    start = block["size_before"][0].as_py()
    total = block["size_total"][0].as_py()
    end = start + int(observed.sum())
    below_start, below_end = (
        count_draws_below(rank, total, n_resamples, seed) for rank in (start, end)
    )
    n_draws = below_end - below_start

    counts = np.tile(observed, (n_resamples + 1, 1))
    nonzero = np.flatnonzero(observed)
    rng = np.random.default_rng([seed, 1, start, end])
    counts[1:, nonzero] = rng.multinomial(n_draws, observed[nonzero] / (end - start))
    positives, negatives = np.hsplit(counts, 2)
    return {
        "resample": np.arange(n_resamples + 1),
        "positives": positives.sum(axis=1),
        "negatives": negatives.sum(axis=1),
        "wins": (positives * (negatives.cumsum(axis=1) - negatives / 2)).sum(axis=1),
        "errors": positives @ (1 - scores) ** 2 + negatives @ scores**2,
    }


def count_draws_below(rank: int, total: int, n_resamples: int, seed: int) -> np.ndarray:
    """Count, per resample, how many of ``total`` uniform draws fall in the first ``rank`` rows.

    The range of ``total`` rows is bisected repeatedly, splitting the draws binomially at each step.
    Each split is seeded by its own bounds, so every task that computes it gets the same result.
    """
    low, high = 0, total
    n_below = np.zeros(n_resamples, np.int64)
    n_inside = np.full(n_resamples, total)
    while low < rank < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, 0, low, high])
        n_left = rng.binomial(n_inside, (middle - low) / (high - low))
        if rank <= middle:
            high, n_inside = middle, n_left
        else:
            low = middle
            n_below = n_below + n_left
            n_inside = n_inside - n_left
    return n_below + n_inside if rank >= high else n_below

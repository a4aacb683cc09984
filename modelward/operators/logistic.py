"""L2-regularised logistic regression using Newton's method, fitting many models per data pass.

Each pass is one Spark job whose tasks sum the loss, gradient and Hessian of every model that has
not yet converged. With few features, convergence takes about five passes, which are shared across
cross-validation folds, hyperparameter sweeps and per-group fits.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from modelward.functions.matrices import runs
from modelward.functions.sql import finite_or_null_sql, quoted
from modelward.operators.preparation import Scaler, class_weights
from modelward.operators.vector_sums import VECTOR_SCHEMA, collect_sums, vector_rows

MAX_ITER = 2000

# Newton's method converges quadratically: the remaining error is about the last step squared.
_STEP_TOLERANCE = 1e-6
# Round coefficients to drop the digits that depend on floating-point summation order.
_DECIMALS = 11


@dataclass(frozen=True)
class LogisticConfig:
    """Hyperparameters for a logistic regression fit.

    ``class_weight`` is 'balanced' or None. ``C`` is the inverse regularisation strength: it scales
    the summed log-loss relative to half the sum of squared coefficients. ``without`` lists the
    features to exclude.
    """

    class_weight: str | None = "balanced"
    C: float = 1.0
    max_iter: int = MAX_ITER
    without: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.class_weight not in ("balanced", None):
            raise ValueError(
                f"class_weight must be 'balanced' or None, not {self.class_weight!r}"
            )
        if not self.C > 0:
            raise ValueError(f"C must be positive, not {self.C}")


class FitState:
    """Newton solver state for one model. The last element of ``weights`` is the intercept."""

    def __init__(
        self,
        features: Sequence[str],
        scaler: Scaler,
        class_counts: Sequence[int],
        config: LogisticConfig,
        parts: Sequence[int] = (0,),
    ) -> None:
        if not all(class_counts):
            raise ValueError(
                "training needs both classes, but has "
                f"{class_counts[0]} rows labelled 0 and {class_counts[1]} labelled 1"
            )
        if not np.isfinite(scaler).all():
            raise ValueError("a feature's values are too large to standardise")
        class_weight = (
            class_weights(class_counts) if config.class_weight else (1.0, 1.0)
        )
        self.scaler = scaler
        self.parts = parts
        self.passes_left = config.max_iter
        self.costs = config.C * np.array(class_weight)
        self.used = np.array([name not in config.without for name in features])
        self.weights = np.zeros(len(features) + 1)
        self.weights[-1] = np.log(
            class_weight[1] * class_counts[1] / (class_weight[0] * class_counts[0])
        )
        self.best = self.weights
        self.best_loss = np.inf
        self.converged = False

    def sums(self, block: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian over a block, flattened into one vector.

        ``block`` has one row per feature, followed by a row of labels.
        """
        medians, means, scales = (values[:, None] for values in self.scaler)
        raw_features = block[:-1]
        is_positive = block[-1] == 1
        design = np.ones_like(block)
        design[:-1] = (
            np.where(np.isnan(raw_features), medians, raw_features) - means
        ) / scales
        design[:-1][~self.used] = 0
        margin = self.weights @ design
        sample_weight = np.where(is_positive, self.costs[1], self.costs[0])
        softplus = np.logaddexp(0, margin)
        probability = np.exp(margin - softplus)
        loss = sample_weight @ (softplus - is_positive * margin)
        gradient = design @ (sample_weight * (probability - is_positive))
        hessian = (
            design * (sample_weight * probability * (1 - probability))
        ) @ design.T
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the sums over all rows, or halve the last step if the loss rose."""
        n_weights = len(self.weights)
        penalty = np.append(np.ones(n_weights - 1), 0)
        loss = sums[0] + penalty @ self.weights**2 / 2
        if loss > self.best_loss * (1 + 1e-10):
            self.weights = (self.weights + self.best) / 2
        else:
            gradient = sums[1 : n_weights + 1] + penalty * self.weights
            hessian = sums[n_weights + 1 :].reshape(n_weights, n_weights) + np.diag(
                penalty
            )
            step = np.linalg.solve(hessian, gradient)
            self.best, self.best_loss = self.weights, loss
            self.weights = self.weights - step
            self.converged = np.abs(step).max() < _STEP_TOLERANCE
        self.passes_left -= 1
        if self.converged:
            self.weights = self.weights.round(_DECIMALS) + 0.0
        elif self.passes_left <= 0 or not np.isfinite(loss):
            raise ArithmeticError("the logistic fit did not converge")


def training_columns(features: Sequence[str], label: str) -> list[str]:
    """Return SQL expressions for the columns of a training block: the features, then the label."""
    return [
        f"{finite_or_null_sql(name)} AS {quoted(name)}" for name in (*features, label)
    ]


def to_training_block(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow ``training_columns`` into a matrix with one row per column; NULL becomes NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


@contextmanager
def training_blocks(
    rows: DataFrame, features: Sequence[str], label: str, part: str = "0"
) -> Iterator[DataFrame]:
    """Pack rows into dense blocks by ``part`` and persist them until the context exits.

    Persisting preserves lineage, so blocks are recomputed if an executor is lost.
    """
    projected = rows.selectExpr(
        f"int({part}) AS _part", *training_columns(features, label)
    )
    blocks = projected.mapInArrow(_pack_blocks, "part int, block binary")
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def run_fits(blocks: DataFrame, fits: Sequence[FitState]) -> None:
    """Run all fits to convergence. Each fit trains only on the blocks in its ``parts``."""
    n_weights = len(fits[0].weights)
    bytes_per_fit = blocks.rdd.getNumPartitions() * 8 * (1 + n_weights + n_weights**2)
    while active_fits := {
        index: fit for index, fit in enumerate(fits) if not fit.converged
    }:
        partials = _partial_sums(blocks, active_fits, n_weights)
        for index, sums in zip(
            *collect_sums(partials, len(active_fits) * bytes_per_fit)
        ):
            fits[index].advance(sums)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block = to_training_block(batch.columns[1:])
        blocks_by_part = {
            part: block[:, indices].tobytes()
            for part, indices in runs(batch["_part"].to_numpy())
        }
        yield pa.record_batch(
            {
                "part": pa.array(blocks_by_part, pa.int32()),
                "block": list(blocks_by_part.values()),
            }
        )


def _partial_sums(
    blocks: DataFrame, fits: Mapping[int, FitState], height: int
) -> DataFrame:
    fits_by_part = defaultdict(list)
    for index, fit in fits.items():
        for part in fit.parts:
            fits_by_part[part].append((index, fit))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["block"]):
                block = np.frombuffer(packed.as_buffer()).reshape(height, -1)
                for index, fit in fits_by_part[part]:
                    sums[index] = sums.get(index, 0) + fit.sums(block)
        if sums:
            yield vector_rows(np.array(list(sums)), np.stack(list(sums.values())))

    return blocks.mapInArrow(sum_partition, VECTOR_SCHEMA)

"""Scalar expressions for classification and drift metrics."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelward.functions.sql import literal

# Default decision threshold, minimum PSI bin share, KL clipping epsilon and PSI severity cutoffs.
THRESHOLD = 0.5
MIN_BIN_SHARE = 1e-6
RATE_EPSILON = 1e-9
MODERATE_PSI = 0.10
SIGNIFICANT_PSI = 0.20


def split_double_sql(value: str) -> list[str]:
    """Return SQL that splits a double into four parts whose sums are independent of row order.

    The first three each hold 26 bits at a fixed position, so they sum without rounding error; the
    last is the remainder below 2^-52. Summing each part and then adding the totals is reproducible.
    """
    rounded_exprs = [
        f"if(abs({value}) < 1e16, rint(({value}) * {2.0**bits!r}D) / {2.0**bits!r}D, {value})"
        for bits in (0, 26, 52)
    ]
    return [
        f"(({fine}) - {coarse})"
        for coarse, fine in pairwise(["0", *rounded_exprs, value])
    ]


def deterministic_sum_sql(value: str) -> str:
    """Return a SQL aggregate that sums doubles with a bit-identical result for any row order."""
    return "(" + " + ".join(f"sum({part})" for part in split_double_sql(value)) + ")"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is NULL."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    """Compute the positive-class F1 score from confusion matrix counts; 0 when undefined."""
    return safe_divide(f"2 * ({tp})", f"2 * ({tp}) + ({fp}) + ({fn})")


def sigmoid(margin: str) -> Column:
    """Convert log-odds to a probability."""
    return F.expr(f"1 / (1 + exp(-({margin})))")


def logit(probability: str, eps: float = 1e-6) -> Column:
    """Convert a probability to log-odds after clipping it to ``[eps, 1 - eps]``."""
    clipped = _clip_rate_sql(probability, eps)
    return F.expr(f"ln({clipped} / (1 - {clipped}))")


def bernoulli_kl(current: str, baseline: str, eps: float = RATE_EPSILON) -> Column:
    """Compute KL(current || baseline) in nats for two positive rates; NULL if either is NULL."""
    p = _clip_rate_sql(current, eps)
    q = _clip_rate_sql(baseline, eps)
    return F.expr(f"{p} * ln({p} / {q}) + (1 - {p}) * ln((1 - {p}) / (1 - {q}))")


def population_stability_index(
    baseline_shares: str, current_shares: str, eps: float = MIN_BIN_SHARE
) -> Column:
    """Compute the PSI of two arrays of bin shares, floored at ``eps`` without renormalizing."""
    p = f"greatest(p, {literal(eps)})"
    q = f"greatest(q, {literal(eps)})"
    terms = f"zip_with({baseline_shares}, {current_shares}, (p, q) -> ({q} - {p}) * ln({q} / {p}))"
    return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")


def classify_psi(psi: str) -> Column:
    """Label a PSI as 'stable' (< 0.10), 'moderate' (<= 0.20) or 'significant' (> 0.20)."""
    return F.expr(f"""CASE WHEN {psi} < {literal(MODERATE_PSI)} THEN 'stable'
                 WHEN {psi} <= {literal(SIGNIFICANT_PSI)} THEN 'moderate'
                 WHEN {psi} IS NOT NULL THEN 'significant' END""")


def _clip_rate_sql(rate: str, eps: float) -> str:
    # Use CASE because it propagates NULL, whereas least and greatest skip it.
    low, high = literal(eps), literal(1 - eps)
    return f"(CASE WHEN {rate} < {low} THEN {low} WHEN {rate} > {high} THEN {high} ELSE {rate} END)"

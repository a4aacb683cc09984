"""Deterministic stratified train/test splits and folds with exact quotas per class.

Rows are ordered by the SHA-256 of ``<seed>:<id>``, so a row's assignment depends on neither its
features nor the table's partitioning. Ids must be unique.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.sql import quoted
from modelward.operators.ordering import with_position

# Default seed and fraction of held-out rows.
SEED = 42
TEST_SIZE = 0.2

_DIGEST_DIGITS = 64
_DIGITS_PER_PASS = 3
_DIGEST_UPPER_BOUND = "g"


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(f"{quoted(label)} IN (0, 1)")


def training_quotas(class_sizes: Mapping[int, int], test_size: float) -> dict[int, int]:
    """Allocate training rows to classes by largest remainder, breaking ties by lowest label."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    total = sum(class_sizes.values())
    n_train = math.floor(total * (1 - Fraction(str(test_size))))
    quotas = {label: size * n_train // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (-(class_sizes[label] * n_train % total), label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    id_col: str,
    label: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` to the labelled rows: 'train' for each class's lowest digests, else 'test'.

    The rows are never sorted or shuffled: once each class's cut-off digest is known, the split is
    a projection.
    """
    return split_and_count(df, id_col, label, test_size, seed)[0]


def split_and_count(
    df: DataFrame, id_col: str, label: str, test_size: float, seed: int
) -> tuple[DataFrame, int]:
    """Return the ``stratified_split`` and its training row count, which needs no extra scan."""
    rows = labelled(df, label)
    digest = _digest(id_col, seed)
    digests = rows.selectExpr(f"int({quoted(label)}) AS label", f"{digest} AS digest")
    buckets = _bucket_sizes(digests, {0: "", 1: ""})
    class_sizes = {label: sum(sizes.values()) for label, sizes in buckets.items()}
    quotas = training_quotas(class_sizes, test_size)
    cutoffs = _find_digest_cutoffs(digests, buckets, quotas)
    cutoff_expr = (
        f"if({quoted(label)} = 0, '{cutoffs.get(0, '')}', '{cutoffs.get(1, '')}')"
    )
    split_col = F.expr(f"if({digest} < {cutoff_expr}, 'train', 'test')")
    return rows.withColumn("split", split_col), sum(quotas.values())


def stratified_folds(
    df: DataFrame, id_col: str, label: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` to the labelled rows, assigned round-robin in digest order within each class."""
    rows = labelled(df, label).withColumn(
        "_digest", F.expr(f"unhex({_digest(id_col, seed)})")
    )
    ranked = with_position(rows, [label], ["_digest"])
    return ranked.selectExpr(
        *map(quoted, df.columns), f"int(position % {n_folds}) AS fold"
    )


def _digest(id_col: str, seed: int) -> str:
    return f"sha2(concat('{seed:d}:', {quoted(id_col)}), 256)"


def _find_digest_cutoffs(
    digests: DataFrame, buckets: Mapping[int, dict[str, int]], quotas: Mapping[int, int]
) -> dict[int, str]:
    """Find a cut-off string for each class such that exactly its quota of digests sort below it.

    Each pass counts digests by three more hex digits within the bucket that contains the cut-off.
    Digests are uniformly distributed, so four passes are enough for a trillion rows.
    """
    remaining = dict(quotas)
    cutoffs = dict.fromkeys(buckets, _DIGEST_UPPER_BOUND)
    while buckets:
        for label, sizes in buckets.items():
            for bucket, size in sorted(sizes.items()):
                if size > remaining[label]:
                    cutoffs[label] = bucket
                    break
                remaining[label] -= size
        unresolved = {
            label: cutoffs[label]
            for label in buckets
            if remaining[label] and len(cutoffs[label]) < _DIGEST_DIGITS
        }
        buckets = _bucket_sizes(digests, unresolved) if unresolved else {}
    return cutoffs


def _bucket_sizes(
    digests: DataFrame, prefixes: Mapping[int, str]
) -> dict[int, dict[str, int]]:
    """Count the digests in each of the up to 4,096 sub-buckets under each class's prefix."""
    prefix_length = max(map(len, prefixes.values()))
    if prefix_length:
        cases = " ".join(
            f"WHEN {label} THEN '{prefix}'" for label, prefix in prefixes.items()
        )
        digests = digests.filter(f"startswith(digest, CASE label {cases} END)")
    buckets = digests.groupBy(
        "label", F.substring("digest", 1, prefix_length + _DIGITS_PER_PASS)
    )
    sizes: dict[int, dict[str, int]] = {}
    for label, bucket, size in zip(*buckets.count().toArrow().to_pydict().values()):
        sizes.setdefault(label, {})[bucket] = size
    return sizes

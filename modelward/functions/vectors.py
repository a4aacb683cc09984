"""Expressions on embeddings stored as ``array<float>``. Arithmetic is in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_DIM = 384


def all_finite(vector: str) -> Column:
    """Check that no element is NULL, NaN or infinite.

    Unlike ``forall``, ``array_contains`` supports codegen. It returns NULL when there is no match
    and the array has a NULL element.
    """
    non_finite_checks = (
        f"array_contains({vector}, float('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    return F.expr(f"({' OR '.join(non_finite_checks)}) IS FALSE")


def all_zero(vector: str) -> Column:
    """Check that every element is zero."""
    return F.expr(f"array_min({vector}) = 0 AND array_max({vector}) = 0")


def dot(left: str, right: str) -> Column:
    """Compute the dot product, summing sequentially from the first element to the last."""
    products = f"zip_with({left}, {right}, (a, b) -> double(a) * b)"
    return F.expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def norm(vector: str) -> Column:
    """Compute the L2 norm."""
    return F.expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))")


def hash_vector(vector: str) -> Column:
    """Hash a vector to a 128-bit key, which is much cheaper to group by than the vector itself."""
    return F.expr(
        f"concat_ws(':', hex(xxhash64(0, {vector})), hex(xxhash64(1, {vector})))"
    )

"""Validation, profiling and normalisation of embedding tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.sql import named, quoted
from modelward.functions.vectors import EMBEDDING_DIM, all_finite, norm

UNIT_NORM_TOLERANCE = 0.001


def filter_valid_vectors(
    df: DataFrame, col: str = "embedding", width: int = EMBEDDING_DIM
) -> DataFrame:
    """Keep the rows whose embedding has exactly ``width`` elements, all finite."""
    return df.filter(f"array_size({quoted(col)}) = {width:d}").filter(
        all_finite(quoted(col))
    )


def find_invalid_vectors(
    df: DataFrame, col: str = "embedding", width: int = EMBEDDING_DIM
) -> DataFrame:
    """Return the rows ``filter_valid_vectors`` rejects, with a ``reason`` instead of the embedding."""
    size = F.array_size(F.col(quoted(col)))
    reason = (
        F.when(size.isNull(), "absent")
        .when(size != width, f"not {width} wide")
        .when(~all_finite(quoted(col)), "not finite")
    )
    return df.withColumn("reason", reason).filter("reason IS NOT NULL").drop(col)


def l2_normalize(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Scale embeddings to unit length and add their original ``norm``. Zero vectors are unchanged."""
    scaled_expr = f"transform({quoted(col)}, x -> float(x / if(norm = 0, 1D, norm)))"
    return df.withColumn("norm", norm(quoted(col))).withColumn(col, F.expr(scaled_expr))


def embedding_shape(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Return ``n_rows``, the non-null count ``n_vectors``, and ``min_dim`` and ``max_dim``."""
    return df.agg(*named(**_shape_exprs(quoted(col))))


def embedding_profile(
    df: DataFrame, col: str = "embedding", width: int = EMBEDDING_DIM
) -> DataFrame:
    """Extend ``embedding_shape`` with row counts by first failed check; ``n_unit`` rows pass all."""
    vector = quoted(col)
    categories = {
        "n_null": f"{vector} IS NULL",
        "n_wrong_width": f"array_size({vector}) != {width:d}",
        "n_non_finite": "(_norm < double('inf')) IS NOT TRUE",
        "n_zero": "_norm = 0",
        "n_not_unit": f"abs(_norm - 1) > {UNIT_NORM_TOLERANCE}",
        "n_unit": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in categories.items()
    )
    return (
        df.withColumn("_norm", norm(vector))
        .withColumn("_class", F.expr(f"CASE {when_clauses} END"))
        .agg(
            *named(
                **_shape_exprs(vector),
                **{name: f"count_if(_class = '{name}')" for name in categories},
            )
        )
    )


def _shape_exprs(vector: str) -> dict[str, str]:
    return {
        "n_rows": "count(*)",
        "n_vectors": f"count({vector})",
        "min_dim": f"min(array_size({vector}))",
        "max_dim": f"max(array_size({vector}))",
    }

"""Order-independent checksums for comparing the contents of tables without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelward.functions.sql import named, quoted
from modelward.operators.scoring import TERM_COLUMNS

# Each row's SHA-256 is rehashed into this many 64-bit words, which can be summed across rows.
_DIGEST_WORDS = 4


def fingerprint(
    df: DataFrame, cols: Sequence[str], decimals: int = 6, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and a ``sha256`` that depends only on the multiset of values in ``cols``.

    Floating-point values are rounded to ``decimals``; NULL, NaN and 0 all hash differently. Row
    digests are summed exactly, so the result is independent of row order and partitioning but
    sensitive to duplicates.
    """
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    struct_args = ", ".join(
        (
            f"'{index}', round(double({quoted(name)}), {decimals:d}) + 0D"
            if name in float_cols
            else f"'{index}', {quoted(name)}"
        )
        for index, name in enumerate(cols)
    )
    words = (
        f"CAST(xxhash64({index}, digest) AS decimal(28))"
        for index in range(_DIGEST_WORDS)
    )
    sums = ", ".join(f"sum({word})" for word in words)
    return (
        df.select(
            *by, *named(digest=f"sha2(to_json(named_struct({struct_args})), 256)")
        )
        .groupBy(*by)
        .agg(
            *named(
                n_rows="count(*)", sha256=f"sha2(concat_ws(':', count(*), {sums}), 256)"
            )
        )
    )


def model_digest(params: DataFrame) -> DataFrame:
    """Identify a model by the ``fingerprint`` of its terms, rounded to eight decimals."""
    return fingerprint(params, TERM_COLUMNS, decimals=8)

"""Column expressions for tokenizing text and parsing id lists from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for a term, a token delimited by Unicode whitespace, and an id that fits in a bigint.
TERM_PATTERN = r"[\p{L}\p{N}]{2,}"
TOKEN_PATTERN = r"\P{IsWhite_Space}+"
ID_PATTERN = r"\A[0-9]{1,18}\z"


def terms(text: str) -> Column:
    """Extract all lowercased terms (runs of two or more alphanumeric characters), in order."""
    return F.regexp_extract_all(F.expr(f"lower({text})"), F.lit(TERM_PATTERN), 0)


def tokens(text: str) -> Column:
    """Split text on whitespace into non-empty tokens; NULL yields an empty array."""
    return F.regexp_extract_all(
        F.expr(f"coalesce({text}, '')"), F.lit(TOKEN_PATTERN), 0
    )


def listed_ids(text: str) -> Column:
    """Parse the tokens that are valid ids, preserving order and duplicates."""
    return F.filter(tokens(text), lambda token: token.rlike(ID_PATTERN)).cast(
        "array<bigint>"
    )


def parse_id_set(text: str) -> Column:
    """Parse text into a sorted array of distinct ids; empty, never NULL, if there are none."""
    return F.sort_array(F.array_distinct(listed_ids(text)))

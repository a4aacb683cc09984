"""Collocation mining: rank phrases by their minimum Dice coefficient over all binary splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.sql import named
from modelward.llm.columns import column, sanitize_text
from modelward.llm.phrase_counts import PhraseCounts, count_phrases
from modelward.operators.joins import lookup_join, checkpoint_with_size
from modelward.operators.ordering import with_position

UNKNOWN_LANGUAGE = "und"
# Scores are Dice coefficients scaled to integer millionths.
SCORE_SCALE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str | None = "lang",
    max_words: int = 4,
    min_count: int = 30,
    contained_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` phrases per language as ``lang, rank, phrase, a, l, r, n, score``.

    Candidates are n-grams of 2 to ``max_words`` words with count ``a`` >= ``min_count``; see
    ``count_phrases``. For a binary split, ``l`` and ``r`` are the counts of the left and right
    parts. ``score`` is the minimum of 2a / (l + r) over all splits, in millionths and rounded down;
    ties go to the first split. A candidate is dropped if a longer one contains it and has at least
    ``contained_percent`` percent of its count. The rest are ranked by score, then by ``a``, then by
    UTF-8 byte order. ``n`` is the language's total word count.

    NULL text is treated as empty. The language is 'und' where it is NULL, or for all rows if
    ``lang`` is None. Texts are never truncated and rows are not deduplicated. Other columns are
    ignored regardless of name. An empty input, or a language with no candidates, yields no rows.
    """
    lang_col = (
        F.lit(None) if lang is None else F.make_valid_utf8(column(lang).cast("string"))
    )
    texts = docs.select(
        *named(
            lang=F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)), text=sanitize_text(text)
        )
    )
    return rank_collocations(
        count_phrases(texts, max_words, min_count), contained_percent, top
    )


def rank_collocations(
    counts: PhraseCounts, contained_percent: int, top: int
) -> DataFrame:
    """Rank precomputed counts as in ``mine_collocations``, without rescanning the texts.

    The arithmetic is exact, even when products of counts exceed 64 bits.
    """
    phrases, totals = counts
    split_parts = _split_phrases(phrases)
    # The highest count among candidates containing a phrase is always attained by one that starts
    # or ends with it, so checking prefixes and suffixes is enough.
    containing_counts = split_parts.groupBy("lang", *named(phrase="part")).agg(
        *named(longer="max(a)")
    )
    part_stats = checkpoint_with_size(
        containing_counts.hint("merge").join(phrases.drop("n_words"), _PHRASE_KEYS)
    )

    part_counts = part_stats.selectExpr("lang", "phrase AS part", "count")
    by_split = lookup_join(split_parts, part_counts, ["lang", "part"]).groupBy(
        *_PHRASE_KEYS, "a", "cut"
    )
    dice_sql = f"{2 * SCORE_SCALE} * CAST(a AS decimal(20)) div (CAST(l AS decimal(20)) + r) AS score"
    split_counts = by_split.agg(
        *named(l="max(if(side = 0, count, 0))", r="max(if(side = 1, count, 0))")
    )
    min_splits = split_counts.groupBy(*_PHRASE_KEYS, "a").agg(
        *named(cut=f"min(struct({dice_sql}, cut, l, r))")
    )

    is_contained = f"100 * CAST(longer AS decimal(20)) div a >= {contained_percent:d}"
    candidates = min_splits.join(part_stats.hint("merge"), _PHRASE_KEYS, "left")
    candidates = candidates.filter(f"({is_contained}) IS NOT TRUE")
    ranked = _top_k_per_language(
        candidates.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), top
    )
    return lookup_join(
        ranked, checkpoint_with_size(totals), ["lang"], key_source=totals
    ).selectExpr("lang", "position + 1 AS rank", "phrase", "a", "l", "r", "n", "score")


def _split_phrases(phrases: DataFrame) -> DataFrame:
    """Explode each candidate into one ``part`` per split point (``cut``) and ``side``."""
    parts_sql = (
        "substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words)"
    )
    return (
        phrases.filter("n_words > 1")
        .selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr("*", f"posexplode(array({parts_sql})) AS (side, part)")
        .selectExpr("lang", "phrase", "count AS a", "cut", "side", "part")
    )


def _top_k_per_language(candidates: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` rows per language, using range partitioning to avoid skew by language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    return with_position(candidates, ["lang"], order).filter(f"position < {top:d}")

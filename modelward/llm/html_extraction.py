"""Main-text extraction as a maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of word and tag tokens. A word's score is the probability that a word with the
same ``(zone, kind)`` features is content; a tag's score is the log probability that such a tag lies
within the content. Words therefore score positive and tags negative, and one linear scan finds the
span with the highest total.

The probabilities are estimated from labelled pages: those that mark their content with an article
element. The features do not encode that label, so the weights generalise to other pages. They do
encode which word in a class name suggests boilerplate, but this only affects the weights. Whether
such a container (a "box") is dropped depends on its score, so long prose can outweigh a
boilerplate-like class name.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.llm.columns import sanitize_text, expand_struct
from modelward.llm.markup import BLOCK_TAGS, BOILERPLATE_WORDS, Token, scan
from modelward.llm.tokens import apply_text_udf
from modelward.workspace import repartition_across_cores

Weights = Mapping[tuple[str, str], float]

# Prior probability that each kind of token is content.
_WORD_PRIORS = {"paragraph": 0.9, "heading": 0.9, "item": 0.6, "loose": 0.4}
_WORD_PRIORS |= {"link": 0.1, "citation": 0.1}
_TAG_PRIORS = (
    {f"<{name}>": 0.8 for name in (*BLOCK_TAGS, "citation")}
    | dict.fromkeys(("<p>", "<br>", "<h1>", "<h2>", "<h3>", "<inline>"), 0.95)
    | dict.fromkeys(("<a>", "<img>", "<div>", "<section>"), 0.3)
    | dict.fromkeys(("<article>", "<main>", "<body>", "<html>"), 0.001)
)
# Strength of the priors, as a pseudo-count of tokens.
_PRIOR_TOKENS = 20
# Per-zone multipliers for the priors, as (word, tag) pairs.
_ZONE_PRIORS = (
    {"open": (1, 1)}
    | dict.fromkeys(("furniture", *BOILERPLATE_WORDS), (0.001, 0.01))
    | {f"{word}?": (0.7, 1) for word in BOILERPLATE_WORDS}
)
# A box with a non-positive total is still kept if any span within it reaches this score.
_MIN_PROSE_SCORE = 10
# Side boxes count as main content if including them beats the best span's score by this factor.
_DOMINANCE_RATIO = 2


def fit_weights(labelled_pages: DataFrame, html: str = "html") -> Weights:
    """Fit a weight for each token ``(zone, kind)`` from all pages with an article element.

    Other pages are skipped. If no page is labelled, the weights fall back to the priors.
    """
    pages = repartition_across_cores(
        labelled_pages.select(sanitize_text(html).alias("html"))
    )
    counts = pages.mapInArrow(
        _count_tokens, "zone string, kind string, inside bigint, n bigint"
    )
    # Safe to collect: zones and kinds come from fixed lists, giving at most a few thousand rows.
    totals = counts.groupBy("zone", "kind").agg(F.sum("inside"), F.sum("n")).collect()
    return weights_from_counts(
        {
            (zone, kind): (n_content, n_total)
            for zone, kind, n_content, n_total in totals
        }
    )


def weights_from_counts(counts: Mapping[tuple[str, str], tuple[int, int]]) -> Weights:
    """Compute smoothed weights from the content and total token counts per ``(zone, kind)``."""
    weights = {}
    for kind, prior in (_WORD_PRIORS | _TAG_PRIORS).items():
        is_tag = kind in _TAG_PRIORS
        for zone, factors in _ZONE_PRIORS.items():
            n_content, n_total = counts.get((zone, kind), (0, 0))
            probability = (n_content + _PRIOR_TOKENS * prior * factors[is_tag]) / (
                n_total + _PRIOR_TOKENS
            )
            weights[zone, kind] = math.log(probability) if is_tag else probability
    return weights


def extract_main_text(
    pages: DataFrame, weights: Weights, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its ``n_chars``, replacing any columns with those names.

    Blocks are joined with a single newline, with HTML entities decoded and whitespace collapsed. A
    NULL page, or one without content, produces an empty string. Each row is processed independently
    and without truncation. Empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        texts = [extract_page_text(page, weights) for page in html_batch.to_pylist()]
        return {"text": texts, "n_chars": list(map(len, texts))}

    fields = {"text": pa.string(), "n_chars": pa.int64()}
    return expand_struct(
        repartition_across_cores(pages),
        apply_text_udf(extract_batch, fields, sanitize_text(html)),
    )


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the text of the top-scoring span, extended to whole blocks and without boilerplate."""
    tokens = list(scan(page))
    scores = _score_tokens(tokens, weights)
    boilerplate_boxes = _find_boilerplate_boxes(tokens, scores)

    def find_best_span(masked_boxes: set[int]) -> tuple[float, int, int]:
        # Masked boxes never score above 0. Insets carry no penalty, as articles continue past them.
        masked_scores = [
            (
                score
                if token.box not in masked_boxes
                else 0 if token.is_inset else min(score, 0)
            )
            for token, score in zip(tokens, scores)
        ]
        start, stop = find_max_subarray(masked_scores)
        return sum(masked_scores[start:stop]), start, stop

    side_boxes = {
        token.box for token in tokens if token.box and not token.is_inset
    } - boilerplate_boxes
    span_score, start, stop = find_best_span(boilerplate_boxes | side_boxes)
    if side_boxes and not any(token.in_article for token in tokens[start:stop]):
        if (candidate := find_best_span(boilerplate_boxes))[
            0
        ] > _DOMINANCE_RATIO * span_score:
            span_score, start, stop = candidate
    while span_score and start and not tokens[start].ends_block:
        start -= 1
    while span_score and stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    return _render_text(tokens[start:stop], boilerplate_boxes)


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first subarray with the max positive sum (Kadane's algorithm)."""
    max_sum = 0.0
    bounds = (0, 0)
    running_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > max_sum:
            max_sum, bounds = running_sum, (start, index + 1)
    return bounds


def _token_size(token: Token) -> int:
    """Return 1 for a tag, or the word count for a text token."""
    return 1 if token.text is None else len(token.text.split())


def _score_tokens(tokens: Sequence[Token], weights: Weights) -> list[float]:
    return [weights[token[:2]] * _token_size(token) for token in tokens]


def _find_boilerplate_boxes(
    tokens: Sequence[Token], scores: Sequence[float]
) -> set[int]:
    scores_by_box = defaultdict(list)
    for token, score in zip(tokens, scores):
        if token.box:
            scores_by_box[token.box].append(score)
    candidates = (
        (box, box_scores)
        for box, box_scores in scores_by_box.items()
        if sum(box_scores) <= 0
    )
    return {
        box
        for box, box_scores in candidates
        if sum(box_scores[slice(*find_max_subarray(box_scores))]) < _MIN_PROSE_SCORE
    }


def _render_text(tokens: Sequence[Token], excluded_boxes: set[int]) -> str:
    blocks = [[]]
    for token in tokens:
        if token.ends_block:
            blocks.append([])
        elif token.text and token.box not in excluded_boxes:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    prior_weights = weights_from_counts({})
    pages = (page.as_py() for batch in batches for page in batch["html"])
    for page in pages:
        tokens = list(scan(page))
        if not any(token.in_article for token in tokens):
            continue
        # The article label also covers embedded ads, so use the prior weights to exclude them.
        inset_tokens = [token for token in tokens if token.box and token.in_article]
        boilerplate_boxes = _find_boilerplate_boxes(
            inset_tokens, _score_tokens(inset_tokens, prior_weights)
        )
        for token in tokens:
            features, size = token[:2], _token_size(token)
            total_counts[features] += size
            if token.in_article and token.box not in boilerplate_boxes:
                content_counts[features] += size
    if total_counts:
        rows = [
            (*features, content_counts[features], n_total)
            for features, n_total in total_counts.items()
        ]
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=["zone", "kind", "inside", "n"]
        )

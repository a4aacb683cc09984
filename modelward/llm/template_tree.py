"""Parse a block of lines into templates on the executors.

As in the Drain log parser (He et al., 2017), obvious variables are masked, and a fixed-depth tree
routes each line by its token count and leading tokens. Drain then merges a leaf's lines
sequentially, which is order-dependent and requires the whole leaf in one place. This module uses
voting within each leaf instead: a token is a variable field if it is much rarer at its position
than most of its line's tokens are at theirs. Votes are counts, so they can be summed across tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelward.llm.tokens import (
    Tokens,
    sizes_to_offsets,
    chain,
    matches_regex,
    mix64,
    segment_positions,
    split,
)

WILDCARD = "<*>"
# Tokens that are variable at any position: those containing a digit, email addresses and URLs.
VARIABLE_PATTERN = r"[0-9]|.@.|://"


@dataclass(frozen=True)
class TemplateTree:
    """Routes lines by ``leading_tokens``; voting preserves at least ``constant_share`` of each."""

    leading_tokens: int = 2
    constant_share: float = 0.6

    def leaves(self, lines: pa.Array) -> np.ndarray:
        """Return the leaf ID of each line. Lines must be non-empty and trimmed of whitespace."""
        tokens = pc.ascii_split_whitespace(lines)
        space = pa.scalar(" ", lines.type)
        prefixes = tokenize_and_mask(
            pc.binary_join(pc.list_slice(tokens, 0, self.leading_tokens), space)
        )
        prefix_hashes = prefixes.totals(
            chain(prefixes.hashes(), segment_positions(prefixes.bounds))
        )
        return chain(prefix_hashes, pc.list_value_length(tokens).to_numpy()).view(
            np.int64
        )

    def templates(
        self, lines: Tokens, votes: np.ndarray, min_votes: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the indices and templates of the lines that may have a frequent template.

        A line qualifies if at least ``constant_share`` of its tokens have ``min_votes`` votes; no
        other line can share its template with that many lines. All-variable lines are omitted.
        """
        n_constants = (
            np.ceil(self.constant_share * lines.counts - 1e-9).astype(np.int64).clip(1)
        )
        is_frequent = lines.totals(votes >= min_votes) >= n_constants
        token_mask = np.repeat(is_frequent, lines.counts)
        offsets = sizes_to_offsets(lines.counts[is_frequent])
        frequent_lines = Tokens(lines.vocabulary, lines.codes[token_mask], offsets)
        votes = votes[token_mask]

        sorted_votes = votes[np.lexsort((-votes, frequent_lines.owners()))]
        quantile_votes = sorted_votes[offsets[:-1] + n_constants[is_frequent] - 1]
        is_constant = 2 * votes > np.repeat(quantile_votes, frequent_lines.counts)
        tokens = pc.if_else(
            is_constant, frequent_lines.vocabulary.take(frequent_lines.codes), WILDCARD
        )
        has_constant = (
            frequent_lines.totals(
                pc.not_equal(tokens, WILDCARD).to_numpy(zero_copy_only=False)
            )
            > 0
        )
        tokens_by_line = pa.LargeListArray.from_arrays(offsets, tokens)
        templates = pc.binary_join(tokens_by_line, pa.scalar(" ", tokens.type))
        return np.flatnonzero(is_frequent)[has_constant], templates.filter(
            has_constant
        ).cast(pa.string())


def tokenize_and_mask(lines: pa.Array) -> Tokens:
    """Tokenize lines, replacing tokens that match ``VARIABLE_PATTERN`` with the wildcard."""
    words = split(lines)
    masked = pc.if_else(
        matches_regex(words.vocabulary, VARIABLE_PATTERN), WILDCARD, words.vocabulary
    )
    return words._replace(vocabulary=masked)


def compute_vote_keys(lines: Tokens, leaves: np.ndarray) -> np.ndarray:
    """Return each token's vote key: a hash of its leaf, position and value."""
    position_hashes = chain(
        np.repeat(leaves.view(np.uint64), lines.counts), segment_positions(lines.bounds)
    )
    return mix64(position_hashes ^ lines.hashes()).view(np.int64)

"""Batch text encoding with a pretrained tokenizer inside Spark tasks."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from modelward.llm.tokens import Tokens, sizes_to_offsets, matches_regex, split

_MAX_CACHED_PARTS = 1 << 20
_PARTS_PER_CALL = 2000

# Latin-1 letters, which Unicode composition does not change, and common trailing punctuation.
_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION_PATTERN = "[.,;:!?]"
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = " It's  a Probe,\tof 12 words:\r\nÉté \x0b(more)\x0c or-less. Größer?! ÑANDÚ... e\u0301 "


def load_tokenizer_json(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produce the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Many tokenizers ignore case and whitespace and split trailing punctuation from words. A text's
    ids are then the concatenated ids of its parts, so each distinct part is encoded once and
    cached, which is many times faster. Probe texts check that this holds for the given tokenizer;
    if not, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [_PROBE_TEXT, *added_tokens, *(f"a{token}b." for token in added_tokens)]
        )
        self._works_by_parts = self._by_parts(probes).equals(self._whole(probes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        ids = self._by_parts(texts) if self._works_by_parts else self._whole(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.tolist(), add_special_tokens=False
        )
        ids = (encoding.ids for encoding in encodings)
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _by_parts(self, texts: pa.Array) -> pa.Array:
        words = split(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), f"{_PUNCTUATION_PATTERN}+", r" \0"
        )
        is_simple_word = matches_regex(
            words.vocabulary, f"^{_LETTERS_PATTERN}{_PUNCTUATION_PATTERN}*$"
        )
        parts = split(pc.if_else(is_simple_word, normalized, words.vocabulary))
        return _concat_token_ids(
            _concat_token_ids(self._ids_of_parts(parts.vocabulary), parts), words
        )

    def _forget(self) -> None:
        self._known_parts = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _ids_of_parts(self, parts: pa.Array) -> pa.Array:
        if len(self._known_parts) > _MAX_CACHED_PARTS:
            self._forget()
        cache_indices = (
            pc.index_in(parts, self._known_parts).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_alpha = matches_regex(parts.take(cache_misses), f"^{_LETTERS_PATTERN}$")
        for encode, mask in (
            (self._encode_letters, is_alpha),
            (self._encode_each, ~is_alpha),
        ):
            new_parts = parts.take(cache_misses[mask])
            cache_indices[cache_misses[mask]] = len(self._known_parts) + np.arange(
                len(new_parts)
            )
            batches = (
                new_parts.slice(start, _PARTS_PER_CALL)
                for start in range(0, len(new_parts), _PARTS_PER_CALL)
            )
            encoded = (
                encode(batch.to_numpy(zero_copy_only=False).tolist())
                for batch in batches
            )
            self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
            self._known_parts = pa.concat_arrays([self._known_parts, new_parts])
        return self._known_ids.take(cache_indices)

    def _encode_each(self, parts: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(parts))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), np.array(encoding.ids, np.uint32)
        )

    def _encode_letters(self, parts: list[str]) -> pa.Array:
        """Encode lowercase alphabetic parts, skipping the costly normalization and splitting."""
        pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        ((byte_level_text, _),) = pre_tokenizer.pre_tokenize_str(" ".join(parts))
        tokens = list(
            map(
                self._tokenizer.model.tokenize, byte_level_text.split(_BYTE_LEVEL_SPACE)
            )
        )
        ids = np.array(
            [token.id for part_tokens in tokens for token in part_tokens], np.uint32
        )
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(list(map(len, tokens))), ids
        )


def _concat_token_ids(vocab_ids: pa.Array, tokens: Tokens) -> pa.Array:
    """Build each text's id list by concatenating the ids of its vocabulary entries."""
    ids_per_token = vocab_ids.take(tokens.codes)
    return pa.LargeListArray.from_arrays(
        ids_per_token.offsets.take(tokens.bounds), ids_per_token.flatten()
    )

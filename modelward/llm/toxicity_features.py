"""Dense feature extraction for toxicity scoring."""

import re
import string
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelward.llm.tokens import Tokens, chain, hash_strings, matches_regex, split

# Common insults and obscenities in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin crap damn dickhead dumb dumbass freak fuck fucker fucking idiot
    idiots imbecile jerk loser losers moron morons pathetic prick scum shit slut stupid whore
    arschloch dummkopf hurensohn mistkerl scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin enculé imbécile merde putain salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi ton ta tes vous votre vos
    tú te ti usted ustedes vosotros
""".split()

# Characters substituted for Latin letters in obfuscated words: leetspeak, Cyrillic and Greek.
HOMOGLYPHS = (
    str.maketrans("013457@$!", "oieastasi")
    | str.maketrans("аеорсухѕі", "aeopcyxsi")
    | str.maketrans("αειο", "aeio")
)

# A word's terms are the word itself and its prefix stems of these lengths.
STEM_LENGTHS = (4, 5)
PRONOUN_WINDOW_WORDS = 3
# Long texts dilute the density features, so hits are also counted in a sliding window of this size.
PASSAGE_WORDS = 100

FEATURE_NAMES = (
    "worst_passage_hits",
    "log_distinct_hits",
    "log_words",
    "insult_density",
    "learned_word_density",
    "learned_stem_density",
    "strong_term_density",
    "strongest_evidence",
    "log_hits",
    "second_person_density",
    "addressed_hit_density",
    "capitalised_share",
    "shouted_share",
    "exclaimed_share",
    "punctuated_share",
    "obfuscated_share",
)

_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’¡¿…"
# Digits or symbols between letters, mixed scripts, invisible or stylized characters, and
# repeated letters.
_OBFUSCATED_PATTERN = "|".join(
    [
        r"\pL[0-9@$*#_.!]+\pL",
        r"[a-zA-Z][\p{Cyrillic}\p{Greek}]|[\p{Cyrillic}\p{Greek}][a-zA-Z]",
        r"[\p{Cf}Ａ-ｚ𝐀-𝚣]",
        *(letter * 3 for letter in string.ascii_letters),
    ]
)
_NEEDS_DEOBFUSCATION_PATTERN = rf"{_OBFUSCATED_PATTERN}|[0-9@$]\pL|\pL[0-9]|[@$]"
_FILLER_CHARS_RE = re.compile(r"[*#_.\u00ad\u200b-\u200f\u2060\ufeff]|[@$]{3,}")
_REPEATED_LETTERS_RE = re.compile(r"([a-z])\1{2,}")
_STRONG_EVIDENCE = 15.0


class Lexicon(NamedTuple):
    """Sorted hashes of learned toxic terms, with each term's log-likelihood ratio in nats."""

    terms: np.ndarray
    evidence: np.ndarray

    def evidence_for(self, terms: np.ndarray) -> np.ndarray:
        """Look up the evidence for each term hash, returning 0 for unknown terms."""
        if len(self.terms) == 0:
            return np.zeros(terms.shape)
        indices = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[indices] == terms, self.evidence[indices], 0.0)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and undo obfuscation."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(normalized, _NEEDS_DEOBFUSCATION_PATTERN)
    deobfuscated = [
        _deobfuscate(word) for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(deobfuscated, normalized.type)
    )


def _deobfuscate(word: str) -> str:
    stripped = _FILLER_CHARS_RE.sub(
        "", unicodedata.normalize("NFKC", word).lower()
    ).strip(_EDGE_PUNCTUATION)
    return _REPEATED_LETTERS_RE.sub(r"\1", stripped.translate(HOMOGLYPHS))


def hash_terms(words: pa.Array) -> np.ndarray:
    """Hash normalized words, returning one row for the full words and one per stem length."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    hashes = np.stack([hash_strings(strings) for strings in (words, *stems)])
    return chain(hashes, np.arange(len(hashes))[:, None]).view(np.int64)


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row per text in ``FEATURE_NAMES`` order; all zeros for a text without words."""
    words = split(texts)
    normalized = normalize_words(words.vocabulary)
    evidence = lexicon.evidence_for(hash_terms(normalized))
    word_evidence = evidence.max(axis=0)
    is_insult = _is_in(normalized, INSULTS)
    hits = np.flatnonzero((is_insult | (word_evidence > 0))[words.codes])
    text_indices = np.searchsorted(words.bounds, hits, side="right") - 1
    max_evidence = np.zeros(len(texts))
    np.maximum.at(max_evidence, text_indices, word_evidence[words.codes[hits]])
    is_second_person = _is_in(normalized, SECOND_PERSON_PRONOUNS)
    n_words = np.maximum(words.counts, 1)
    is_strong = is_insult | (word_evidence >= _STRONG_EVIDENCE)
    hit_codes = normalized.dictionary_encode().indices.to_numpy()[words.codes[hits]]
    distinct_hit_texts = np.unique(
        hit_codes.astype(np.int64) * len(texts) + text_indices
    ) % max(len(texts), 1)

    def density(vocab_mask: np.ndarray) -> np.ndarray:
        return words.totals(vocab_mask[words.codes]) / n_words

    features = {
        "worst_passage_hits": _max_passage_hits(words, hits, text_indices),
        "log_distinct_hits": np.log1p(
            np.bincount(distinct_hit_texts, minlength=len(texts))
        ),
        "log_words": np.log1p(words.counts),
        "insult_density": density(is_insult),
        "learned_word_density": density(evidence[0] > 0),
        "learned_stem_density": density(evidence[1:].any(axis=0)),
        "strong_term_density": density(is_strong),
        "strongest_evidence": np.minimum(max_evidence, 2 * _STRONG_EVIDENCE),
        "log_hits": np.log1p(np.bincount(text_indices, minlength=len(texts))),
        "second_person_density": density(is_second_person),
        "addressed_hit_density": _count_second_person_hits(
            words, is_second_person, hits, text_indices
        )
        / n_words,
        "capitalised_share": density(matches_regex(words.vocabulary, r"^\p{Lu}")),
        "shouted_share": density(matches_regex(words.vocabulary, r"\p{Lu}{3}")),
        "exclaimed_share": density(matches_regex(words.vocabulary, r"[!?]")),
        "punctuated_share": density(matches_regex(words.vocabulary, r"[[:punct:]]")),
        "obfuscated_share": density(
            matches_regex(words.vocabulary, _OBFUSCATED_PATTERN)
        ),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _is_in(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(word_list, words.type)).to_numpy(
        zero_copy_only=False
    )


def _max_passage_hits(
    words: Tokens, hits: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each text's maximum number of lexicon hits in any ``PASSAGE_WORDS``-word window."""
    stops = np.minimum(hits + PASSAGE_WORDS, words.bounds[text_indices + 1])
    max_hits = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_hits, text_indices, np.searchsorted(hits, stops) - np.arange(len(hits))
    )
    return max_hits


def _count_second_person_hits(
    words: Tokens,
    is_second_person: np.ndarray,
    hits: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Count each text's lexicon hits within ``PRONOUN_WINDOW_WORDS`` of a second-person pronoun."""
    pronoun_positions = np.flatnonzero(is_second_person[words.codes])
    start = np.maximum(hits - PRONOUN_WINDOW_WORDS, words.bounds[text_indices])
    stop = np.minimum(hits + PRONOUN_WINDOW_WORDS + 1, words.bounds[text_indices + 1])
    is_near_pronoun = np.searchsorted(pronoun_positions, stop) > np.searchsorted(
        pronoun_positions, start
    )
    return np.bincount(text_indices[is_near_pronoun], minlength=len(words.counts))

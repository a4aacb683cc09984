"""A small masked language model that predicts a word from its left and right context.

The dense layers have a fixed size and operate on word classes. Each frequent word has its own
class, and the remaining words are bucketed into frequency *bands*. A word in a band may also have
a short parameter row; only these rows grow with the vocabulary (cf. Baevski and Auli, 2019):

* *traits* are a low-rank embedding, projected and added to the band's input embedding;
* *affinities* weight the word within each of a few latent *roles* (Saul and Pereira, 1997).

The context embeddings are weighted by relative position, summed and passed through a ReLU. A
two-level hierarchical softmax (Goodman, 2001) then predicts either a group of frequent words and
the word within it, or a band and a role. A word's probability is therefore exactly normalized over
the whole vocabulary, but computing it requires only that word's row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from modelward.llm.tokens import sizes_to_offsets

N_TRAITS = N_ROLES = 8
# Code for positions outside a text. As an index, it selects the last entry of ``WordParams``.
PADDING_CODE = -1

_SPAN_WORDS, _SPANS_PER_STEP = 64, 64
# Per-word rows are rarely updated, so they use a higher learning rate than the dense layers.
_EMBEDDING_LR_SCALE = 8


@dataclass(frozen=True)
class NetworkConfig:
    """Context words per side (``reach``), hidden size (``width``) and word class layout."""

    reach: int = 2
    width: int = 32
    n_groups: int = 32
    group_size: int = 64
    n_bands: int = 8

    def __post_init__(self) -> None:
        if self.width % 2:
            raise ValueError(f"the width must be even, not {self.width}")

    @property
    def n_frequent(self) -> int:
        """The number of single-word classes. Band classes are numbered after them."""
        return self.n_groups * self.group_size

    @property
    def n_classes(self) -> int:
        """The number of classes, which is also the class id used for ``PADDING_CODE``."""
        return self.n_frequent + self.n_bands

    @property
    def layers(self) -> dict[str, int]:
        """The number of rows in each layer, where a row has ``width`` parameters."""
        input_layers = {
            "embeddings": self.n_classes + 1,
            "traits": N_TRAITS,
            "offsets": 2 * self.reach,
        }
        output_layers = {
            "groups": self.n_groups + self.n_bands,
            "slots": self.n_frequent,
        }
        return input_layers | output_layers | {"roles": N_ROLES}

    def bands(self, counts: np.ndarray) -> np.ndarray:
        """Map word counts to frequency bands. Each band starts at a power of four."""
        return ((np.frexp(counts)[1] - 1) // 2).clip(0, self.n_bands - 1)

    def groups(self, classes: np.ndarray) -> np.ndarray:
        """Map classes to top-level softmax groups. Each band is its own group."""
        band_groups = np.int32(classes) - self.n_frequent + self.n_groups
        return np.where(
            classes < self.n_frequent, classes // self.group_size, band_groups
        )


class WordParams(NamedTuple):
    """Each word's class, parameter row (traits and affinities) and trainable flag, by code."""

    classes: np.ndarray
    rows: np.ndarray
    has_row: np.ndarray


class MaskedBatch(NamedTuple):
    """Word ``codes`` and the positions to predict, each ``masked`` only in its own window."""

    codes: np.ndarray
    masked: np.ndarray


class _Activations(NamedTuple):
    """Forward pass outputs. Masked positions are sorted by class, with ``in_bands`` last.

    The ``*_chances`` arrays hold probabilities, one column per position. ``own_groups`` and
    ``own_slots`` index the entries for the target words.
    """

    classes: np.ndarray
    rows: np.ndarray
    inputs: np.ndarray
    masked: np.ndarray
    hidden: np.ndarray
    by_group: list[tuple[int, slice]]
    in_bands: slice
    own_groups: tuple[np.ndarray, np.ndarray]
    own_slots: tuple[np.ndarray, np.ndarray]
    group_chances: np.ndarray
    slot_chances: np.ndarray
    role_chances: np.ndarray
    affinities: np.ndarray


def iter_masked_batches(
    codes: np.ndarray,
    offsets: np.ndarray,
    radius: int,
    rng: np.random.Generator | None = None,
) -> Iterator[MaskedBatch]:
    """Yield batches that together mask every word once, shuffling the spans if ``rng`` is given."""
    pad_positions = offsets[:-1].repeat(radius)
    n_spans = (len(codes) + len(pad_positions)) // _SPAN_WORDS + 1
    n_trailing_pads = (
        n_spans * _SPAN_WORDS + 2 * radius - len(codes) - len(pad_positions)
    )
    padded_codes = np.insert(
        codes, np.append(pad_positions, [len(codes)] * n_trailing_pads), PADDING_CODE
    )
    spans = sliding_window_view(padded_codes, _SPAN_WORDS + 2 * radius)[::_SPAN_WORDS]
    order = np.arange(n_spans) if rng is None else rng.permutation(n_spans)
    is_inner = np.pad(np.ones(_SPAN_WORDS, bool), radius)
    for start in range(0, n_spans, _SPANS_PER_STEP):
        batch_spans = spans[order[start : start + _SPANS_PER_STEP]]
        yield MaskedBatch(
            batch_spans.ravel(),
            np.flatnonzero((batch_spans != PADDING_CODE) & is_inner),
        )


class WindowNetwork:
    """The dense layers, as views into ``parameters``. The last hidden unit is a bias fixed at 1."""

    def __init__(
        self, shape: NetworkConfig, parameters: np.ndarray | None = None
    ) -> None:
        layer_ends = np.cumsum(list(shape.layers.values()))
        if parameters is None:
            parameters = np.zeros((layer_ends[-1], shape.width), np.float32)
        self.shape, self.parameters = shape, parameters
        *layers, slots, self.roles = np.split(parameters, layer_ends[:-1])
        self.embeddings, self.traits, self.offsets, self.groups = layers
        self.slots = slots.reshape(shape.n_groups, shape.group_size, shape.width)

    @classmethod
    def from_counts(
        cls, shape: NetworkConfig, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize an untrained network that predicts each class by its relative frequency."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        for layer in (network.embeddings, network.traits):
            layer[:] = rng.normal(0, 0.3, layer.shape)
        network.offsets[:] = rng.choice([-1, 1], network.offsets.shape)
        network.roles[:, :-1] = rng.normal(0, 0.3, (N_ROLES, shape.width - 1))
        group_counts = np.bincount(
            shape.groups(np.arange(shape.n_classes)), counts + 1e-6
        )
        slot_counts = counts[: shape.n_frequent].reshape(shape.n_groups, -1) + 1e-6
        network.groups[:, -1] = np.log(group_counts / group_counts.sum())
        network.slots[..., -1] = np.log(
            slot_counts / slot_counts.sum(axis=1, keepdims=True)
        )
        return network

    def log_chances(
        self, batch: MaskedBatch, word_params: WordParams, normalizers: np.ndarray
    ) -> np.ndarray:
        """Return each masked word's log-probability, per unit of its count for words in a band.

        ``normalizers[band, role]`` is the sum of count times role affinity over the band's words.
        """
        acts = self._forward(batch, word_params)
        probs = np.float64(acts.group_chances[acts.own_groups])
        probs[: acts.in_bands.start] *= acts.slot_chances[acts.own_slots]
        target_normalizers = normalizers[
            acts.classes[acts.masked[acts.in_bands]] - self.shape.n_frequent
        ].T
        probs[acts.in_bands] *= (
            acts.role_chances * acts.affinities / target_normalizers
        ).sum(axis=0)
        log_probs = np.empty(len(batch.codes))
        log_probs[acts.masked] = np.log(probs)
        return log_probs[batch.masked]

    def train(
        self, batches: Iterator[MaskedBatch], word_params: WordParams, rate: float
    ) -> None:
        """Take one step per batch: AdaGrad on the dense layers, gradient ascent on per-word rows.

        The summed gradient of a word that occurs n times in a batch is divided by sqrt(n).
        """
        sum_squared_grads = np.ones_like(self.parameters)
        for batch in batches:
            grad_dense, grad_rows = self.gradients(batch, word_params)
            sum_squared_grads += grad_dense * grad_dense
            self.parameters += (
                np.float32(rate) * grad_dense / np.sqrt(sum_squared_grads)
            )
            positions = np.flatnonzero(word_params.has_row[batch.codes])
            codes = batch.codes[positions]
            _, inverse, counts = np.unique(
                codes, return_inverse=True, return_counts=True
            )
            step_sizes = np.float32(_EMBEDDING_LR_SCALE * rate / np.sqrt(counts))[
                inverse
            ]
            _scatter_add(
                word_params.rows,
                codes,
                grad_rows.take(positions, axis=0) * step_sizes[:, None],
            )

    def gradients(
        self, batch: MaskedBatch, word_params: WordParams
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the dense parameters and each position's row.

        The role normalizers are estimated from the batch's band words, not the full vocabulary.
        """
        acts = self._forward(batch, word_params)
        grads = WindowNetwork(self.shape)
        # Backpropagate the loss; the gradients are negated on return.
        hidden = acts.hidden
        group_errors = acts.group_chances
        slot_errors = acts.slot_chances
        group_errors[acts.own_groups] -= 1
        slot_errors[acts.own_slots] -= 1
        grads.groups[:], grad_hidden = (
            group_errors @ hidden,
            group_errors.T @ self.groups,
        )
        for group, span in acts.by_group:
            np.matmul(slot_errors[:, span], hidden[span], out=grads.slots[group])
            grad_hidden[span] += slot_errors[:, span].T @ self.slots[group]

        grad_rows = np.zeros_like(acts.rows)
        if acts.affinities.size:
            role_errors, grad_affinities = _role_gradients(
                acts.role_chances, acts.affinities
            )
            grads.roles[:] = role_errors @ hidden[acts.in_bands]
            grad_hidden[acts.in_bands] += role_errors.T @ self.roles
            grad_rows[acts.masked[acts.in_bands], N_TRAITS:] = grad_affinities.T

        grad_hidden *= hidden > 0
        grad_hidden[:, -1] = 0
        grad_context = np.zeros_like(acts.inputs[2 * self.shape.reach :])
        grad_context[acts.masked - self.shape.reach] = grad_hidden
        grad_inputs = np.zeros_like(acts.inputs)
        for i, neighbours in enumerate(self._neighbours(len(acts.inputs))):
            grads.offsets[i] = np.einsum(
                "ij,ij->j", grad_context, acts.inputs[neighbours]
            )
            grad_inputs[neighbours] += grad_context * self.offsets[i]
        _scatter_add(grads.embeddings, acts.classes, grad_inputs)
        grads.traits[:] = acts.rows[:, :N_TRAITS].T @ grad_inputs
        grad_rows[:, :N_TRAITS] = grad_inputs @ self.traits.T
        return -grads.parameters, -grad_rows

    def _forward(self, batch: MaskedBatch, word_params: WordParams) -> _Activations:
        config = self.shape
        classes = word_params.classes[batch.codes]
        rows = word_params.rows.take(batch.codes, axis=0)
        inputs = self.embeddings.take(classes, axis=0)
        inputs += rows[:, :N_TRAITS] @ self.traits
        context = np.zeros_like(inputs[2 * config.reach :])
        for weights, neighbours in zip(self.offsets, self._neighbours(len(inputs))):
            context += inputs[neighbours] * weights

        masked = batch.masked[np.argsort(classes[batch.masked], kind="stable")]
        hidden = np.maximum(context.take(masked - config.reach, axis=0), 0)
        hidden[:, -1] = 1
        n_frequent = np.count_nonzero(classes[masked] < config.n_frequent)
        groups, slots = np.divmod(classes[masked[:n_frequent]], config.group_size)
        starts = sizes_to_offsets(sizes := np.bincount(groups)).tolist()
        by_group = [
            (group, slice(*starts[group : group + 2]))
            for group in np.flatnonzero(sizes)
        ]
        slot_logits = np.empty((config.group_size, n_frequent), np.float32)
        for group, span in by_group:
            np.matmul(self.slots[group], hidden[span].T, out=slot_logits[:, span])
        in_bands = slice(n_frequent, None)
        columns = np.arange(len(masked))
        affinities = rows.take(masked[in_bands], axis=0)[:, N_TRAITS:].T.copy()
        logits = (
            self.groups @ hidden.T,
            slot_logits,
            self.roles @ hidden[in_bands].T,
            affinities,
        )
        targets = (config.groups(classes[masked]), columns), (
            slots,
            columns[:n_frequent],
        )
        probs = map(softmax, logits)
        return _Activations(
            classes, rows, inputs, masked, hidden, by_group, in_bands, *targets, *probs
        )

    def _neighbours(self, n_positions: int) -> list[slice]:
        """Return, per context offset, the slice of neighbours of positions with a full window."""
        radius = self.shape.reach
        starts = (start for start in range(2 * radius + 1) if start != radius)
        return [slice(start, start + n_positions - 2 * radius) for start in starts]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a column-wise softmax in place, clipping logits so no probability underflows to 0."""
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -60, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _role_gradients(
    probs: np.ndarray, affinities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of -log(sum(prob * affinity / mean affinity)) for both logit arrays."""
    means = affinities.mean(axis=1, keepdims=True)
    posteriors = probs * affinities / means
    posteriors /= posteriors.sum(axis=0)
    posterior_ratios = posteriors.mean(axis=1, keepdims=True) / means
    grad_via_means = affinities * (posterior_ratios - posterior_ratios.T @ affinities)
    return probs - posteriors, affinities - posteriors + grad_via_means


def _scatter_add(table: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table[indices]``, accumulating duplicates. The row width must be even."""
    # np.add.at is only fast on flat indices, and a complex64 view adds two floats per index.
    table = table.view(np.complex64)
    values = values.view(np.complex64)
    flat_indices = np.intp(indices)[:, None] * table.shape[1] + np.arange(
        table.shape[1]
    )
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())

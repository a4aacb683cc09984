"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a window network.

The model has two parts. The dense layers have a fixed size and are sent to every task. The
``WordTable`` grows with the corpus: it holds every word's count and a parameter row for each word
that reaches a minimum count. It is never collected or broadcast; each block of texts receives only
the entries for its own words.

Training runs in rounds. Each block is assigned to one round, in which it trains the current model
on all its words. The updates from a round's blocks are then merged (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from modelward.functions.matrices import matrix_to_binary_column
from modelward.llm.text_blocks import (
    BLOCK_BYTES,
    TextBlock,
    TextBlocks,
    partition_by_page,
    decode_payloads,
)
from modelward.llm.tokens import mix64
from modelward.llm.window_network import (
    N_ROLES,
    N_TRAITS,
    NetworkConfig,
    WindowNetwork,
    WordParams,
    iter_masked_batches,
    softmax,
)
from modelward.llm.word_table import (
    UPDATE_DTYPE,
    RESPONSE_DTYPE,
    QUANTIZATION_STEP,
    SETTLED_COUNT,
    WordTable,
    quantize,
    find_key_indices,
)
from modelward.operators.vector_sums import sum_vectors
from modelward.workspace import (
    run_concurrently,
    release,
    write_scratch_table,
    short_lived_shuffles,
)

# Pseudocount that gives an out-of-vocabulary word a nonzero probability.
UNSEEN_COUNT = 0.01

_SCORES_SCHEMA = from_arrow_schema(
    pa.schema(
        {"n_tokens": "int64", "pseudo_log_likelihood": "f8", "pseudo_perplexity": "f8"}
    )
)
# A block's training output: per-page vocabulary updates and slices of its dense-layer update.
_UPDATES_SCHEMA = from_arrow_schema(
    pa.schema(
        {"page": "int32", "payload": "binary", "key": "int64", "vector": "binary"}
    )
)
_SLICE_SIZE = 512
# Values are quantized to these steps before aggregation, so the sums are exact in any order.
_DENSE_STEP, _MASS_STEP = 2**-4, 2**-16


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters. Words seen at least ``min_count`` times get their own parameters.

    Some probability mass is reserved for ``n_unseen`` out-of-vocabulary words.
    """

    shape: NetworkConfig = NetworkConfig()
    min_count: int = 5
    n_unseen: int = 1 << 20
    n_turns: int = 2
    learning_rate: float = 0.1
    block_bytes: int = BLOCK_BYTES
    seed: int = 0


class DenseParams(NamedTuple):
    """The fixed-size part of a model: the sorted keys of the ``frequent`` words, and the layers.

    ``masses`` holds, for each band and role, the sum of count times affinity over all its words.
    """

    training: TrainingConfig
    frequent: np.ndarray
    parameters: np.ndarray | None = None
    masses: np.ndarray | None = None

    def words(self, keys: np.ndarray, entries: np.ndarray) -> WordParams:
        """Build the network's per-word parameters from word keys and their vocabulary entries."""
        config = self.training.shape
        frequent_idx = find_key_indices(keys, self.frequent)
        bands = config.bands(entries["count"])
        classes = np.where(frequent_idx < 0, config.n_frequent + bands, frequent_idx)
        has_row = (frequent_idx < 0) & (entries["count"] >= self.training.min_count)
        rows = np.zeros((len(keys) + 1, N_TRAITS + N_ROLES), np.float32)
        np.multiply(entries["row"], np.float32(QUANTIZATION_STEP), out=rows[:-1])
        # Embeddings are initialized from the key's hash, so untrained rows need not be stored.
        initial_values = mix64(keys).view(np.int8).reshape(-1, N_TRAITS)
        rows[:-1, :N_TRAITS] += initial_values * np.float32(has_row / 256)[:, None]
        classes = np.append(classes, config.n_classes).astype(
            np.min_scalar_type(config.n_classes)
        )
        return WordParams(classes, rows, np.append(has_row, False))


class MaskedModel(NamedTuple):
    """A trained model. Its ``vocabulary`` is a scratch table in the shared directory."""

    core: DenseParams
    vocabulary: WordTable


def fit_masked_model(
    docs: DataFrame, text: str = "text", training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Count all words, then train for one epoch, using every token as a target exactly once.

    The model is deterministic: it does not depend on row order, partitioning or the cluster. Other
    columns only affect the hash that assigns rows to blocks. Duplicate rows count each time, NULL
    texts are treated as empty, and long texts are not truncated. A table with no rows or no words
    yields a uniform model over the unseen words.
    """
    with short_lived_shuffles(docs.sparkSession):
        blocks = TextBlocks.of(docs, text, [], training.block_bytes)
        model = _fit(blocks, training)
    release(blocks.table)
    return model


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    Every token is predicted from its context, without truncation, and the log-probabilities are
    summed. A text that is NULL or has no words gets a log-likelihood of 0 and a NULL perplexity.
    Identical texts get the same score, up to rounding. All rows are preserved, existing columns
    with the output names are replaced, and empty input returns no rows.
    """
    passthrough_cols = docs.drop(*_SCORES_SCHEMA.names).columns
    sizes = model.core.training.block_bytes, model.vocabulary.n_pages
    with short_lived_shuffles(docs.sparkSession):
        return _score(TextBlocks.of(docs, text, passthrough_cols, *sizes), model)


def fit_and_score(
    docs: DataFrame, text: str = "text", training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a model and score the same rows, shuffling and tokenizing them only once.

    The score columns replace the text column.
    """
    passthrough_cols = docs.drop(text, *_SCORES_SCHEMA.names).columns
    with short_lived_shuffles(docs.sparkSession):
        blocks = TextBlocks.of(docs, text, passthrough_cols, training.block_bytes)
        return _score(blocks, _fit(blocks, training))


def _fit(blocks: TextBlocks, training: TrainingConfig) -> MaskedModel:
    spark = blocks.table.sparkSession
    vocabulary = WordTable.count(blocks)
    core = _init_dense_params(vocabulary, training)
    n_rounds = min(training.n_turns, blocks.n_shards)
    for round_idx in range(n_rounds):
        rate = training.learning_rate * (1 - round_idx / (n_rounds + 1))
        train = partial(_train_block, core=core, rate=rate, n_pages=vocabulary.n_pages)
        round_blocks = blocks.part(round_idx, n_rounds)
        prev_vocabulary = vocabulary
        updates = write_scratch_table(
            round_blocks.apply(
                train,
                _UPDATES_SCHEMA,
                prev_vocabulary.look_up(round_blocks),
                RESPONSE_DTYPE,
            )
        )
        vocabulary, parameters = run_concurrently(
            spark,
            partial(
                prev_vocabulary.updated, updates.select("page", "payload").dropna()
            ),
            partial(
                _apply_mean_update,
                core.parameters,
                updates.select("key", "vector").dropna(),
            ),
        )
        core = core._replace(parameters=parameters)
        release(updates, prev_vocabulary.pages)
    return MaskedModel(
        core._replace(masses=_compute_masses(vocabulary, core)), vocabulary
    )


def _init_dense_params(vocabulary: WordTable, training: TrainingConfig) -> DenseParams:
    """Initialize the dense parameters so that the model predicts each word's unigram frequency."""
    config = training.shape

    def select_top_words(entries: np.ndarray) -> pa.RecordBatch:
        entries = entries[entries["count"] >= training.min_count]
        word_counts = pa.record_batch(
            {"key": np.int64(entries["key"]), "n": entries["count"]}
        )
        return word_counts.sort_by([("n", "descending"), ("key", "ascending")])[
            : config.n_frequent
        ]

    ranked = vocabulary.scan(select_top_words, "key bigint, n bigint").orderBy(
        F.desc("n"), "key"
    )
    top_counts = dict(
        sorted((key % 2**64, n) for key, n in ranked.take(config.n_frequent))
    )
    core = DenseParams(training, np.array(list(top_counts), np.uint64))
    counts = np.zeros(config.n_classes)
    counts[: len(top_counts)] = list(top_counts.values())
    counts[config.n_frequent :] = _compute_masses(vocabulary, core).sum(axis=1)
    network = WindowNetwork.from_counts(config, counts, training.seed)
    return core._replace(parameters=network.parameters)


def _compute_masses(vocabulary: WordTable, core: DenseParams) -> np.ndarray:
    config = core.training.shape

    def compute_partial_masses(entries: np.ndarray) -> pa.RecordBatch:
        entries = entries[find_key_indices(entries["key"], core.frequent) < 0]
        affinities = softmax(
            entries["row"][:, N_TRAITS:].T.copy() * np.float32(QUANTIZATION_STEP)
        )
        bands = config.bands(entries["count"])
        sums = np.zeros((N_ROLES, config.n_bands), np.int64)
        for role_sums, role_affinities in zip(sums, affinities):
            np.add.at(
                role_sums,
                bands,
                np.int64(role_affinities * entries["count"] / _MASS_STEP + 0.5),
            )
        return pa.record_batch({"cell": np.arange(sums.size), "n": sums.T.ravel()})

    masses = np.zeros((config.n_bands, N_ROLES))
    for cell, n in (
        vocabulary.scan(compute_partial_masses, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        masses.flat[cell] = max(n, 1) * _MASS_STEP
    masses[0] += core.training.n_unseen * UNSEEN_COUNT / N_ROLES
    return masses


def _train_block(
    block: TextBlock, entries: np.ndarray, core: DenseParams, rate: float, n_pages: int
) -> Iterator[pa.RecordBatch]:
    """Train on one block and yield its model updates as ``_UPDATES_SCHEMA`` batches."""
    config = core.training.shape
    keys = block.words["key"]
    words = core.words(keys, entries)
    network = WindowNetwork(config, core.parameters.copy())
    trainable_idx = np.flatnonzero(words.has_row)
    initial_rows = words.rows[trainable_idx]
    rng = np.random.default_rng(core.training.seed)
    network.train(
        iter_masked_batches(block.codes, block.bounds, config.reach, rng), words, rate
    )

    updates = np.empty(len(trainable_idx), UPDATE_DTYPE)
    updates["key"], updates["row"] = keys[trainable_idx], quantize(
        (words.rows[trainable_idx] - initial_rows) / QUANTIZATION_STEP
    )
    updates["weight"] = np.minimum(block.words["count"][trainable_idx], SETTLED_COUNT)
    pages, payloads = partition_by_page(updates, n_pages)
    yield _to_updates_batch(page=pages, payload=payloads)

    # Prepend the weight so that it is summed together with the weighted deltas.
    weighted_deltas = np.append(1.0, network.parameters - core.parameters) * len(
        block.codes
    )
    quantized = np.rint(weighted_deltas / _DENSE_STEP)
    slices = np.pad(quantized, (0, -len(quantized) % _SLICE_SIZE)).reshape(
        -1, _SLICE_SIZE
    )
    yield _to_updates_batch(
        key=np.arange(len(slices)), vector=matrix_to_binary_column(slices)
    )


def _to_updates_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = max(map(len, columns.values()))
    schema = to_arrow_schema(_UPDATES_SCHEMA)
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(n_rows, f.type)) for f in schema], schema
    )


def _apply_mean_update(parameters: np.ndarray, slices: DataFrame) -> np.ndarray:
    """Return the parameters plus the mean of the blocks' updates, weighted by token count."""
    sums = decode_payloads(
        sum_vectors(slices).toArrow().sort_by("key")["vector"], np.float64
    )
    if not sums[:1].any():
        return parameters
    mean = sums[1 : 1 + parameters.size] / sums[0]
    return np.float32(parameters + mean.reshape(parameters.shape))


def _score(blocks: TextBlocks, model: MaskedModel) -> DataFrame:
    core = model.core
    fields = [*blocks.carried, *_SCORES_SCHEMA]
    # Use positional column names inside the tasks to support arbitrary input column names.
    schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(fields)]
    )

    def score_block(block: TextBlock, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        log_likelihoods = _compute_log_likelihoods(block, entries, core)
        n_tokens = np.int64(np.diff(block.bounds))
        perplexities = pa.array(
            np.exp(-log_likelihoods / np.maximum(n_tokens, 1)), mask=n_tokens == 0
        )
        batch = pa.record_batch(
            [*block.carried, n_tokens, log_likelihoods, perplexities], schema.names
        )
        yield batch.cast(to_arrow_schema(schema))

    scored = blocks.apply(
        score_block, schema, model.vocabulary.look_up(blocks), RESPONSE_DTYPE
    )
    return scored.toDF(*(field.name for field in fields))


def _compute_log_likelihoods(
    block: TextBlock, entries: np.ndarray, core: DenseParams
) -> np.ndarray:
    config = core.training.shape
    words = core.words(block.words["key"], entries)
    counts = np.maximum(entries["count"], UNSEEN_COUNT)
    log_counts = np.log(np.where(words.classes[:-1] < config.n_frequent, 1, counts))
    network = WindowNetwork(config, core.parameters)
    log_likelihoods = np.zeros(len(block.bounds) - 1)
    offset = 0
    for batch in iter_masked_batches(block.codes, block.bounds, config.reach):
        log_probs = network.log_chances(batch, words, core.masses)
        positions = np.arange(
            offset, offset := offset + len(log_probs), dtype=block.bounds.dtype
        )
        doc_indices = np.searchsorted(block.bounds, positions, side="right") - 1
        np.add.at(
            log_likelihoods,
            doc_indices,
            log_probs + log_counts[batch.codes[batch.masked]],
        )
    return log_likelihoods

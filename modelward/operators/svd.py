"""Truncated SVD of a document-term matrix, and the text embeddings derived from it.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011) with dynamic shifts (Feng,
Yu, Xie and Tang, 2024) over all documents, regardless of corpus size. The basis has one row per
term. Rows for terms shared by several blocks form a separate table; the rest are co-located with
their block's document vectors and are never shuffled.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import (
    MAX_SLICE_BYTES,
    blocks_of,
    binary_column_to_matrix,
    column_to_matrix,
    list_column_to_matrix,
    chunk_indices,
    matrix_to_list_column,
)
from modelward.functions.similarity import row_norms, unit_rows
from modelward.functions.vectors import EMBEDDING_DIM
from modelward.operators.components import connected_components, label_local_components
from modelward.operators.joins import lookup_join, checkpoint_with_size
from modelward.operators.sparse_blocks import (
    BLOCK_SCHEMA,
    OTHER,
    TERM,
    TEXT,
    SparseBlock,
    BlockedMatrix,
    BlockKernel,
    RowChunk,
    ChunkIterator,
    TermVectors,
)
from modelward.operators.split import SEED
from modelward.operators.tfidf import TfidfCorpus
from modelward.operators.vector_sums import (
    VECTOR_SCHEMA,
    sum_sorted_vectors,
    vector_rows,
)
from modelward.workspace import (
    checkpoint,
    run_concurrently,
    run_on_executors,
    release,
    scratch_scope,
    short_lived_shuffles,
    small_batches,
)

N_COMPONENTS = 258
TOLERANCE = 0.15

# Singular values below this fraction of the largest, and projection norms below it, count as zero.
NEGLIGIBLE_THRESHOLD = 1e-6

_MAX_PASSES = 30
_PROJECTION_SCHEMA = "key bigint, projection array<float>, leverage double"

logger = logging.getLogger(__name__)


class Spectrum(NamedTuple):
    """Leading singular values, and the largest relative residual measured in each pass."""

    singular_values: np.ndarray
    residuals: tuple[float, ...] = ()


class Decomposition(NamedTuple):
    """A matrix, its ``Spectrum``, and its vocabulary with each term's ``projection``."""

    matrix: BlockedMatrix
    singular_values: np.ndarray
    residuals: tuple[float, ...]
    terms: DataFrame


class _Basis(NamedTuple):
    """A basis of the current subspace: the transposed matrix times the ``texts`` document vectors.

    Rows for private terms are stored in ``texts`` and the rest in ``shared``. ``gram`` is the Gram
    matrix of its columns, and ``quotient`` is the Rayleigh quotient of the orthonormal basis that
    it was computed from.
    """

    texts: DataFrame
    shared: TermVectors
    gram: np.ndarray
    quotient: np.ndarray

    def release(self) -> None:
        release(self.texts, self.shared.table)


def compute_spectrum(
    matrix: BlockedMatrix,
    n_components: int = N_COMPONENTS,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> Spectrum:
    """Compute the same singular values as ``decompose``, without building the projection."""
    if matrix.n_texts == 0:
        return Spectrum(np.empty(0))
    spark = matrix.blocks.sparkSession
    with scratch_scope(), short_lived_shuffles(spark), small_batches(spark):
        return _leading_subspace(matrix, n_components, tolerance, seed)[0]


def decompose(
    corpus: TfidfCorpus,
    n_components: int = N_COMPONENTS,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> Decomposition:
    """Compute the leading components of the uncentred matrix A of L2-normalised TF-IDF rows.

    Returns fewer than ``n_components`` if the rank is lower. Each pass measures the residual
    |A'Av - s^2 v| / s^2 of every component (s, v) from the previous pass, which bounds the relative
    distance from s^2 to a true squared singular value. Iteration stops once no residual exceeds
    ``tolerance``, so the result has had one more pass than the bound accounts for.
    """
    spark = corpus.weights.sparkSession
    matrix = BlockedMatrix.of(corpus.weights)
    if matrix.n_texts == 0:
        empty_terms = corpus.vocabulary.selectExpr(
            "*", "CAST(array() AS array<float>) AS projection"
        )
        return Decomposition(matrix, *compute_spectrum(matrix), empty_terms)
    find_subspace = partial(_leading_subspace, matrix, n_components, tolerance, seed)
    with short_lived_shuffles(spark), small_batches(spark):
        (spectrum, basis, rotation), term_components = run_concurrently(
            spark, find_subspace, partial(_term_connected_components, matrix)
        )
    with small_batches(spark):
        projection = _zero_unrepresented_terms(
            _compute_projection(basis, rotation), term_components
        )
    basis.release()
    keyed_vocab = corpus.vocabulary.withColumn("key", F.xxhash64("term"))
    terms = lookup_join(projection, keyed_vocab, ["key"]).select(
        *corpus.vocabulary.columns, "projection"
    )
    return Decomposition(matrix, *spectrum, terms)


def svd_embed(
    items: DataFrame,
    matrix: BlockedMatrix,
    terms: DataFrame,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Add an ``embedding`` column to ``items``, computed from each ``item_id``'s TF-IDF row.

    The row is projected using ``Decomposition.terms``, L2-normalised and zero-padded to ``width``.
    A document with a negligible projection gets the zero vector.
    """

    def embed(
        _: SparseBlock, per_term: np.ndarray, steps: ChunkIterator
    ) -> Iterator[pa.RecordBatch]:
        for chunk, _ in steps:
            normalised = unit_rows(chunk.times(per_term), NEGLIGIBLE_THRESHOLD)
            padded = np.pad(
                np.float32(normalised), [(0, 0), (0, width - normalised.shape[1])]
            )
            yield pa.record_batch(
                {"item_id": chunk.item_ids, "embedding": matrix_to_list_column(padded)}
            )

    schema = "item_id bigint, embedding array<float>"
    embedded = matrix.apply(embed, schema, _projection_rows(matrix, terms))
    embedding_or_zero = F.expr(f"coalesce(embedding, array_repeat(0F, {width:d}))")
    return items.join(embedded.hint("merge"), "item_id", "left").withColumn(
        "embedding", embedding_or_zero
    )


def component_fit(
    matrix: BlockedMatrix, terms: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Measure in one pass how well each component v of ``Decomposition.terms`` fits a matrix A.

    Returns the norms s = |Av| and the residuals |A'Av - s^2 v| / s^2. For the matrix that was
    decomposed, these are the singular values and the remaining error. For a corpus that has since
    changed, growing residuals indicate drift. The residual is NaN for a component onto which no
    document projects.
    """

    def project(
        block: SparseBlock, per_term: np.ndarray, steps: ChunkIterator
    ) -> Iterator[pa.RecordBatch]:
        def compute_doc_vectors(
            chunk: RowChunk, _: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            projected = chunk.times(per_term)
            return np.float32(projected), projected.T @ projected

        return _with_products(block, steps, compute_doc_vectors, per_term.shape[1])

    with scratch_scope(), small_batches(terms.sparkSession):
        term_vectors = _projection_rows(matrix, terms)
        eigenvalues = squared_norms = np.zeros(term_vectors.width)
        if matrix.n_texts and term_vectors.width:
            basis = _next_basis(matrix, project, term_vectors.width, term_vectors)
            eigenvalues, squared_norms = np.diag(basis.quotient), np.diag(basis.gram)
    residual_norms = np.sqrt((squared_norms - eigenvalues**2).clip(min=0))
    return np.sqrt(eigenvalues), residual_norms / np.where(
        eigenvalues > NEGLIGIBLE_THRESHOLD**2, eigenvalues, np.nan
    )


def _projection_rows(matrix: BlockedMatrix, terms: DataFrame) -> TermVectors:
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield vector_rows(batch["key"], list_column_to_matrix(batch["projection"]))

    shape_exprs = "count(*)", "coalesce(max(size(projection)), 0)"
    n_terms, n_components = terms.selectExpr(*shape_exprs).head()
    rows = terms.selectExpr("xxhash64(term) AS key", "projection").mapInArrow(
        serialise, VECTOR_SCHEMA
    )
    return matrix.term_rows(rows, n_terms, n_components)


def _leading_subspace(
    matrix: BlockedMatrix, n_components: int, tolerance: float, seed: int
) -> tuple[Spectrum, _Basis, np.ndarray]:
    """Run subspace iteration from random linear combinations of the documents until convergence.

    Returns the spectrum, the final basis and the rotation that maps it to the leading components.
    Residuals cannot detect a component that is still missing from the basis. A component's initial
    weight shrinks as the corpus grows, so the document count sets the minimum number of passes.
    """
    spark = matrix.blocks.sparkSession
    width = 2 * n_components
    min_passes = max(3, 1 + math.ceil(math.log(matrix.n_texts / width, 4)))
    basis = _next_basis(matrix, partial(_random_start, width=width, seed=seed), width)
    [(rotation, _)] = run_on_executors(
        spark,
        partial(_orthonormalising_transform, basis.gram, NEGLIGIBLE_THRESHOLD / 2),
    )
    shift, residuals = 0.0, []
    for iteration in range(1, _MAX_PASSES + 1):
        prev_basis, n_columns = basis, rotation.shape[1]
        kernel = partial(_power_iteration_step, rotation=rotation, shift=shift)
        basis = _next_basis(
            matrix, kernel, n_columns, prev_basis.shared, prev_basis.texts
        )
        prev_basis.release()
        (rotation, shifted_eigenvalues), residual = run_on_executors(
            spark,
            partial(_orthonormalising_transform, basis.gram, NEGLIGIBLE_THRESHOLD**2),
            partial(_largest_residual, basis.gram, basis.quotient, shift, n_components),
        )
        eigenvalues = shifted_eigenvalues + shift
        residuals.append(residual)
        logger.info(
            "pass %d over %d blocks: residual %.3f",
            iteration,
            matrix.n_blocks,
            residuals[-1],
        )
        # A rank-deficient basis already spans the whole row space, so one pass is exact.
        if n_columns < width or (
            iteration >= min_passes and residuals[-1] <= tolerance
        ):
            spectrum = Spectrum(np.sqrt(eigenvalues[:n_components]), tuple(residuals))
            return spectrum, basis, rotation[:, :n_components]
        # Centre the unwanted part of the spectrum on zero, where it decays fastest.
        shift = eigenvalues[-1] / 2
    raise ArithmeticError(
        f"a residual of {residuals[-1]:.3g} is left after {_MAX_PASSES} passes"
    )


def _next_basis(
    matrix: BlockedMatrix,
    kernel: BlockKernel,
    width: int,
    shared: TermVectors | None = None,
    texts: DataFrame | None = None,
) -> _Basis:
    """Run one pass: compute document vectors with ``kernel``, then sum the shared term vectors."""
    with scratch_scope() as keep:
        texts = keep(matrix.store(matrix.apply(kernel, BLOCK_SCHEMA, shared, texts)))
    shared = matrix.shared_rows(texts, width)
    products = texts.filter(f"part = {OTHER}").select("key", "vector")
    if matrix.n_blocks > 1:
        # Sum the partial results on the executors in a fixed order, and collect only the total.
        shared_vectors = shared.table.select("vector")
        partials = products.union(
            shared_vectors.mapInArrow(
                partial(_partial_gram, width=width), VECTOR_SCHEMA
            )
        )
        sorted_partials = partials.repartition("key").sortWithinPartitions(
            "key", "vector"
        )
        products = sum_sorted_vectors(
            sorted_partials, np.float64, vector_rows, VECTOR_SCHEMA
        )
    totals = products.toArrow().sort_by("key")["vector"].combine_chunks()
    return _Basis(
        texts, shared, *np.hsplit(binary_column_to_matrix(totals, np.float64), 2)
    )


def _random_start(
    block: SparseBlock, _: np.ndarray, steps: ChunkIterator, width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng([seed, block.label % 2**64])

    def compute_doc_vectors(
        chunk: RowChunk, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_vectors = rng.standard_normal((len(chunk.item_ids), width), np.float32)
        return doc_vectors, np.zeros((width, width))

    return _with_products(block, steps, compute_doc_vectors, width)


def _power_iteration_step(
    block: SparseBlock,
    per_term: np.ndarray,
    steps: ChunkIterator,
    rotation: np.ndarray,
    shift: float,
) -> Iterator[pa.RecordBatch]:
    """Compute document vectors Y such that A'Y = (A'A - shift) V, for the orthonormal basis V."""

    def compute_doc_vectors(
        chunk: RowChunk, prev_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        projected = chunk.times(per_term) @ rotation
        quotient = projected.T @ projected
        if shift:
            projected -= prev_vectors @ (shift * rotation)
        return np.float32(projected), quotient

    return _with_products(block, steps, compute_doc_vectors, rotation.shape[1])


def _with_products(
    block: SparseBlock,
    steps: ChunkIterator,
    compute_doc_vectors: Callable[
        [RowChunk, np.ndarray], tuple[np.ndarray, np.ndarray]
    ],
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a block's new document vectors, its private term vectors and its partial products.

    The products are the Gram matrix of the private term vectors and the block's contribution to
    the Rayleigh quotient, stacked horizontally. ``compute_doc_vectors`` returns one chunk's new
    vectors and its contribution to the quotient.
    """
    private_vectors = np.zeros((block.is_private.sum(), width), np.float32)
    quotient = np.zeros((width, width))
    for chunk, prev_vectors in steps:
        doc_vectors, partial_quotient = compute_doc_vectors(chunk, prev_vectors)
        quotient += partial_quotient
        chunk.add_transposed(doc_vectors, block.is_private, private_vectors)
        yield from block.as_rows(TEXT, doc_vectors, chunk.item_ids)
    yield from block.as_rows(TERM, private_vectors, block.keys[block.is_private])
    gram = _gram(
        (
            private_vectors[rows]
            for rows in chunk_indices(np.arange(len(private_vectors)), 4096)
        ),
        width,
    )
    yield from block.as_rows(OTHER, np.hstack([gram, quotient]))


def _gram(parts: Iterator[np.ndarray], width: int) -> np.ndarray:
    float64_parts = (part.astype(np.float64) for part in parts)
    return sum((part.T @ part for part in float64_parts), np.zeros((width, width)))


def _partial_gram(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of a partition's term vectors, padded with zeros for the quotient."""
    gram = _gram(
        (
            column_to_matrix(batch["vector"])
            for batch in blocks_of(batches, MAX_SLICE_BYTES)
        ),
        width,
    )
    yield vector_rows(np.arange(width), np.hstack([gram, np.zeros_like(gram)]))


def _largest_residual(
    gram: np.ndarray, quotient: np.ndarray, shift: float, n_wanted: int
) -> float:
    """Return the largest relative residual among the leading Ritz pairs of the previous basis.

    The image of a Ritz vector is a multiple of that vector plus an orthogonal residual, so only
    the norms of the images are needed. These come from ``gram``, which belongs to the new basis.
    """
    eigenvalues, eigenvectors = (
        array[..., -n_wanted:] for array in np.linalg.eigh(quotient)
    )
    squared_residuals = (
        np.einsum("ij,ij->j", eigenvectors, gram @ eigenvectors)
        - (eigenvalues - shift) ** 2
    )
    return float(np.max(np.sqrt(squared_residuals.clip(min=0)) / eigenvalues))


def _orthonormalising_transform(
    gram: np.ndarray, cut: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transform from a tall matrix to its left singular vectors, and the singular values.

    Singular values below ``cut`` times the largest are dropped. Columns are normalised first,
    which keeps small singular values accurate even though they come from a Gram matrix.
    """
    norms = np.sqrt(np.diag(gram))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_nonzero = eigenvalues > 1e-13 * eigenvalues[-1]
    scales = np.sqrt(eigenvalues[is_nonzero])
    eigenvectors = eigenvectors[:, is_nonzero]
    left_vectors, singular_values, _ = np.linalg.svd(
        (eigenvectors * scales).T * norms, full_matrices=False
    )
    rotation = (eigenvectors / scales / norms[:, None]) @ left_vectors
    # A singular vector's sign is arbitrary; make the largest entry of each column positive.
    rotation *= np.sign(
        rotation[np.abs(rotation).argmax(axis=0), np.arange(len(singular_values))]
    )
    is_significant = singular_values >= cut * singular_values[0]
    return rotation[:, is_significant], singular_values[is_significant]


def _compute_projection(basis: _Basis, rotation: np.ndarray) -> DataFrame:
    """Return each term's row of the leading components, with its squared norm as ``leverage``."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks_of(batches, MAX_SLICE_BYTES):
            rows = np.float32(column_to_matrix(batch["vector"]) @ rotation)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "projection": matrix_to_list_column(rows),
                    "leverage": row_norms(rows) ** 2,
                }
            )

    private_vectors = basis.texts.filter(f"part = {TERM}").select("key", "vector")
    rows = private_vectors.union(basis.shared.table.select("key", "vector"))
    return checkpoint(rows.mapInArrow(rotate, _PROJECTION_SCHEMA))


def _term_connected_components(matrix: BlockedMatrix) -> DataFrame:
    """Return ``key, island`` for the connected components of the term co-occurrence graph.

    ``island`` identifies a component by its lowest key. That key has no row of its own.
    """

    def emit_edges(
        block: SparseBlock, _: np.ndarray, steps: ChunkIterator
    ) -> Iterator[pa.RecordBatch]:
        roots = np.arange(len(block.keys))
        for chunk, _ in steps:
            first_terms = chunk.columns[np.searchsorted(chunk.rows, chunk.rows)]
            edges = roots[np.stack([chunk.columns, first_terms])]
            roots = label_local_components(edges, len(roots))[roots]
        yield pa.record_batch({"key": block.keys, "root": block.keys[roots]})

    with scratch_scope() as keep:
        term_components = connected_components(
            matrix.apply(emit_edges, "key bigint, root bigint")
        )
        return keep(checkpoint_with_size(term_components.toDF("key", "island")))


def _zero_unrepresented_terms(
    projection: DataFrame, term_components: DataFrame
) -> DataFrame:
    """Zero the projection of terms whose connected component has no leading singular vector.

    An exact singular vector lies within one connected component, so a component's total leverage
    is the number of such vectors it contains. A total well below one is convergence error, which
    normalisation would amplify into a spurious embedding for an unrelated document.
    """
    component_id = F.coalesce("island", "key")
    rows = lookup_join(projection, term_components, ["key"], "left").withColumn(
        "island", component_id
    )
    represented = (
        rows.groupBy("island")
        .agg(F.sum("leverage").alias("n_held"))
        .filter("n_held >= 0.5")
    )
    projection_expr = "if(n_held IS NULL, array_repeat(0F, size(projection)), projection) AS projection"
    return lookup_join(
        rows, checkpoint_with_size(represented), ["island"], "left"
    ).selectExpr("key", projection_expr)

"""Test the SVD's shuffle volume per pass and its convergence criterion."""

import numpy as np
import pytest

from modelward import workspace
from modelward.operators import sparse_blocks, svd
from modelward.operators.sparse_blocks import BlockedMatrix
from modelward.operators.tfidf import fit_corpus
from tests.support import brute_force as plain
from tests.support.plans import get_shuffle_row_counts


@pytest.fixture(scope="module")
def contents() -> list[str]:
    """Return a synthetic corpus with far more documents than distinct terms."""
    rng = np.random.default_rng(0)
    return [
        " ".join(f"w{word}" for word in rng.zipf(1.2, 6) % 150) for _ in range(3000)
    ]


@pytest.fixture(scope="module")
def matrix(spark, contents) -> BlockedMatrix:
    session = spark.newSession()
    session.conf.set(workspace.BLOCK_SETTING, 256 << 10)
    session.conf.set(workspace.BROADCAST_SETTING, 0)
    docs = session.createDataFrame(
        list(enumerate(contents)), "item_id int, text string"
    )
    return BlockedMatrix.of(fit_corpus(docs, "item_id", "text").weights)


def test_blocks_use_separate_buckets_and_leave_no_catalog_tables(matrix):
    files = matrix.blocks.selectExpr("block", "input_file_name()").distinct().collect()
    assert len(files) == len({name for _, name in files}) == matrix.n_blocks > 2
    assert not [
        t for t in matrix.blocks.sparkSession.catalog.listTables() if not t.isTemporary
    ]


def test_each_pass_shuffles_only_shared_term_rows(matrix, monkeypatch):
    def make_spy(materialize):
        def spy(df, *args, **kwargs):
            shuffle_counts.extend(get_shuffle_row_counts(df))
            return materialize(df, *args, **kwargs)

        return spy

    shuffle_counts = []
    for name in ("bucketed_table", "checkpoint_measuring"):
        monkeypatch.setattr(sparse_blocks, name, make_spy(getattr(workspace, name)))
    n_passes = len(svd.compute_spectrum(matrix, n_components=24).residuals)
    flags_df = matrix.blocks.filter(
        f"key = {sparse_blocks.SparseBlock._fields.index('is_private')}"
    )
    n_shared = sum(bytes(row.vector).count(0) for row in flags_df.collect())
    assert (
        shuffle_counts == [n_shared] * (2 * n_passes + 1)
        and n_shared < matrix.n_texts / 4
    )


def test_iterates_until_residual_is_within_tolerance(matrix, contents):
    exact_values, _, _ = plain.compute_exact_embeddings(contents, [], rank=24)
    values, residuals = svd.compute_spectrum(matrix, n_components=24, tolerance=0.02)
    assert residuals[-1] <= 0.02 < residuals[-2] and len(residuals) > 4
    assert np.abs(values**2 / exact_values**2 - 1).max() < residuals[-1]


def test_largest_residual_matches_ritz_vector_residuals():
    rng = np.random.default_rng(0)
    dense, shift = rng.normal(size=(60, 40)), 11.0
    gram, (basis, _) = dense.T @ dense, np.linalg.qr(rng.normal(size=(40, 10)))
    shifted_product = gram @ basis - shift * basis
    rayleigh_quotient = basis.T @ gram @ basis
    ritz_values, eigenvectors = np.linalg.eigh(rayleigh_quotient)
    ritz_vectors = basis @ eigenvectors
    expected = (
        np.linalg.norm(gram @ ritz_vectors - ritz_vectors * ritz_values, axis=0)
        / ritz_values
    )[-4:].max()
    actual = svd._largest_residual(
        shifted_product.T @ shifted_product, rayleigh_quotient, shift, 4
    )
    assert actual == pytest.approx(expected)


def test_raises_if_not_converged_within_max_passes(matrix, monkeypatch):
    monkeypatch.setattr(svd, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="residual of"):
        svd.compute_spectrum(matrix, n_components=24)

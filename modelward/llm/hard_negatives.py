"""Hard negative mining for contrastive training: other-label rows scoring just below a positive.

Each positive of an anchor defines a score window, and these windows can overlap. Their upper bounds
split the score range into disjoint slots, so a row falls into at most one. Each task keeps the top
k rows per slot. A window's negatives are then the top rows of its own slot and all lower slots,
merged in descending score order. The corpus is scanned once for the positives, comparing each
anchor only with rows of the same label, and once for all windows together. It is never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import runs
from modelward.functions.sql import named
from modelward.llm.integer_vectors import (
    SearchHits,
    Shard,
    TopKAccumulator,
    to_padded_matrix,
    assign_probe_ids,
    select_valid_vectors,
    shards,
)
from modelward.operators.joins import checkpoint_with_size
from modelward.operators.ordering import top_rows
from modelward.operators.tiles import scan_corpus

_HITS_SCHEMA = "probe bigint, slot bigint, hit_id bigint, score bigint"


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` rows.

    Both inputs need an integer id, an integer vector (see ``quantize``) and a label. Rows are ranked
    by inner product with the anchor, with ties broken by lower id. An anchor's positives are the top
    ``n_positives`` rows with the same label and a different id. Each positive is paired with the top
    ``n_negatives`` rows of other labels whose score is within ``window_percent`` of its own, bounds
    inclusive. A positive with a negative score therefore has no negatives.

    Rows with a NULL id, label, vector or component are skipped. Shorter vectors, including empty
    ones, are zero-padded. Duplicate anchors each get results, and duplicate corpus rows count
    separately. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "ask for at least one positive and negative, in a window within 0 to 100"
        )
    anchors = assign_probe_ids(
        select_valid_vectors(anchors, id_col, vector, label=label)
    )
    corpus = select_valid_vectors(corpus, id_col, vector, label=label)

    def search_top_k(probes: DataFrame, kernel: partial) -> DataFrame:
        hits = scan_corpus(probes, corpus, kernel, _HITS_SCHEMA)
        order = [F.desc("score"), "hit_id"]
        return top_rows(hits, ["probe", "slot"], order, kernel.keywords["k"], "place")

    windows = _build_score_windows(
        search_top_k(anchors, partial(_search_positives, k=n_positives)), window_percent
    )
    anchor_slots = checkpoint_with_size(anchors.join(windows.hint("merge"), "probe"))
    slot_hits = search_top_k(
        anchor_slots, partial(_search_slot_negatives, k=n_negatives)
    )
    # Slot 0 has the highest scores, so this sorts each anchor's hits by descending score.
    sorted_hits = named(
        finds="sort_array(collect_list(struct(slot, place, hit_id, score)))"
    )
    window_slot = "array_position(uppers, upper) - 1"
    window_hits = (
        f"filter(finds, find -> find.slot >= {window_slot} AND find.score >= lower)"
    )
    return (
        anchor_slots.select("probe", "id", "uppers", "windows")
        .join(slot_hits.groupBy("probe").agg(*sorted_hits).hint("merge"), "probe")
        .selectExpr("*", "inline(windows)")
        .selectExpr(
            "*",
            f"posexplode(slice({window_hits}, 1, {n_negatives:d})) AS (before, find)",
        )
        .selectExpr(
            "id AS anchor_id",
            "hit_id AS positive_id",
            "before + 1 AS rank",
            "find.hit_id AS negative_id",
            "score AS positive_score",
            "find.score AS negative_score",
        )
    )


def _build_score_windows(
    positives: DataFrame, window_percent: tuple[int, int]
) -> DataFrame:
    """Return each anchor's non-empty ``windows`` and its slot bounds, ``uppers`` and ``lowers``.

    A slot's lower bound is just above the next slot's upper bound, or higher if no window extends
    that low.
    """
    bounds = named(
        lower=f"bigint(ceil({window_percent[0]:d} * CAST(score AS decimal(20)) / 100))",
        upper=f"bigint(floor({window_percent[1]:d} * CAST(score AS decimal(20)) / 100))",
    )
    min_lower = "array_min(filter(windows, w -> w.upper >= upper).lower)"
    lowers = f"transform(uppers, (upper, slot) -> greatest({min_lower}, get(uppers, slot + 1) + 1))"
    return (
        positives.select("probe", "hit_id", "score", *bounds)
        .filter("lower <= upper")
        .groupBy("probe")
        .agg(*named(windows="collect_list(struct(hit_id, score, lower, upper))"))
        .selectExpr("*", "sort_array(array_distinct(windows.upper), false) AS uppers")
        .selectExpr("*", f"{lowers} AS lowers")
    )


def _search_positives(
    anchors: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's top ``k`` rows with the same label and a different id, all in slot 0."""
    vectors = to_padded_matrix(anchors["vector"])
    anchor_ids = anchors["id"].to_numpy()
    top_k = TopKAccumulator(len(anchors), k)
    anchors_by_label = dict(runs(_encode_labels(anchors, anchors)))

    def search_label(
        label_shard: Shard, anchor_indices: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[SearchHits]:
        for panel_indices, panel_vectors in label_shard.panels(vectors[anchor_indices]):
            list_indices = anchor_indices[panel_indices]
            scores = panel_vectors @ label_shard.postings
            rows, cols = _cells(scores >= min_scores[list_indices, None])
            id_differs = label_shard.ids[cols] != anchor_ids[list_indices[rows]]
            rows, cols = rows[id_differs], cols[id_differs]
            yield list_indices[rows], label_shard.ids[cols], scores[rows, cols]

    def search_shard(shard: Shard, min_scores: np.ndarray) -> Iterator[SearchHits]:
        for label_code, row_indices in runs(_encode_labels(shard.rows, anchors)):
            if label_code in anchors_by_label:
                yield from search_label(
                    shard.take(row_indices), anchors_by_label[label_code], min_scores
                )

    for shard in shards(blocks, vectors):
        top_k.add(search_shard(shard, shard.comparable(top_k.floors(shard))))
    yield _to_hits_batch(top_k, anchors, n_slots=1)


def _search_slot_negatives(
    anchors: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows with a different label for each slot of each anchor."""
    vectors, uppers, lowers = (
        to_padded_matrix(anchors[name]) for name in ("vector", "uppers", "lowers")
    )
    n_slots = uppers.shape[1]
    # Give padding slots the empty range [1, 0] so that they match nothing.
    lowers[
        np.arange(n_slots) >= anchors["uppers"].value_lengths().to_numpy()[:, None]
    ] = 1
    top_k = TopKAccumulator(uppers.size, k)
    anchor_labels = _encode_labels(anchors, anchors)

    def search_shard(
        shard: Shard, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> Iterator[SearchHits]:
        shard_labels = _encode_labels(shard.rows, anchors)
        for panel_indices, panel_vectors in shard.panels(vectors):
            scores = panel_vectors @ shard.postings
            for slot, (lower, upper) in enumerate(
                zip(min_scores[panel_indices].T, max_scores[panel_indices].T)
            ):
                rows, cols = _cells(
                    (scores >= lower[:, None]) & (scores <= upper[:, None])
                )
                label_differs = shard_labels[cols] != anchor_labels[panel_indices[rows]]
                rows = rows[label_differs]
                cols = cols[label_differs]
                yield panel_indices[rows] * n_slots + slot, shard.ids[cols], scores[
                    rows, cols
                ]

    for shard in shards(blocks, vectors):
        min_scores = np.maximum(top_k.floors(shard).reshape(lowers.shape), lowers)
        top_k.add(
            search_shard(shard, shard.comparable(min_scores), shard.comparable(uppers))
        )
    yield _to_hits_batch(top_k, anchors, n_slots)


def _encode_labels(batch: pa.RecordBatch, anchors: pa.RecordBatch) -> np.ndarray:
    """Encode labels of any type as integers, using -1 for labels that no anchor has."""
    return pc.index_in(batch["label"], anchors["label"]).fill_null(-1).to_numpy()


def _cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _to_hits_batch(
    top_k: TopKAccumulator, anchors: pa.RecordBatch, n_slots: int
) -> pa.RecordBatch:
    anchor_indices, slots = np.divmod(top_k.lists, n_slots)
    columns = [anchors["probe"].take(anchor_indices), slots, top_k.ids, top_k.scores]
    return pa.record_batch(columns, ["probe", "slot", "hit_id", "score"])

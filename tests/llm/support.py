"""Synthetic test data and row-by-row reference implementations of the operators."""

import itertools
import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def table(
    spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA, n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(n_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_random_text(seed: int, n_words: int, n_kinds: int = 5000) -> str:
    rng = random.Random(seed)
    word_ids = (str(int(n_kinds ** rng.random())) for _ in range(n_words))
    return " ".join(
        "w" + "".join("abcdefghij"[int(digit)] for digit in word_id)
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with NULL, blank and very long texts, special characters, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "one\n"),
        (6, "É\u00a0é \x00 😀\x1f\u2028 İ"),
        (7, make_random_text(7, 60)),
        (7, make_random_text(7, 60)),
        (7, make_random_text(8, 70)),
        (None, make_random_text(8, 70)),
        (None, make_random_text(9, 55)),
        (None, None),
        (-(2**63), make_random_text(10, 300_000)),
        (2**63 - 1, "x" * 50_000),
    ]


def shingles(text: str | None) -> set:
    tokens = [token.encode().lower() for token in words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicates(docs: list[tuple]) -> list[tuple]:
    """Cluster near-duplicates by computing the Jaccard similarity of every document pair."""
    shingle_sets = [shingles(text) for _, text in docs]

    def is_near_duplicate(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= 75 * (
            len(left) + len(right) - n_shared
        )

    pairs = itertools.combinations(range(len(docs)), 2)
    edges = (
        (a, b) for a, b in pairs if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    )
    components = reference_connected_components(range(len(docs)), edges)
    rows = []
    for i, (doc_id, _) in enumerate(docs):
        min_id = min(
            (docs[j][0] for j in components[i] if docs[j][0] is not None), default=None
        )
        rows.append(
            (doc_id, len(shingle_sets[i]), min_id, doc_id == min_id, len(components[i]))
        )
    return rows

"""Evaluate retrieval results against relevance judgements with columns ``q_id, gt_ids``.

Results are always joined to judgements on ``q_id``. The recall denominator is the number of
ground-truth ids, and questions with no ground-truth ids are excluded from all averages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.sql import named, quoted
from modelward.functions.text import parse_id_set, listed_ids, tokens
from modelward.functions.vectors import EMBEDDING_DIM
from modelward.operators.embeddings import filter_valid_vectors
from modelward.operators.joins import lookup_join, union_by_name
from modelward.operators.search import (
    ranked_lists,
    score_pairs,
    rank_pairs_in_corpus,
    search_top_k,
)
from modelward.workspace import checkpoint


def parse_id_list(df: DataFrame, col: str, into: str = "gt_ids") -> DataFrame:
    """Parse a column of whitespace-separated ids into a sorted, deduplicated array column."""
    return df.withColumn(into, parse_id_set(quoted(col)))


def align_judgements(
    ranked: DataFrame, judgements: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each judged question to its retrieved ``doc_ids``, defaulting to an empty array.

    With ``how='full'``, unjudged queries are also kept, with empty ``gt_ids``.
    """
    id_arrays = {
        name: F.expr(f"coalesce({name}, array())") for name in ("doc_ids", "gt_ids")
    }
    return judgements.join(ranked, "q_id", how).withColumns(id_arrays)


def with_retrieval_metrics(aligned: DataFrame) -> DataFrame:
    """Add per-question ``recall`` and ``is_exact`` (retrieved and ground-truth sets are equal)."""
    n_matched = "size(array_intersect(doc_ids, gt_ids))"
    n_relevant = "nullif(size(gt_ids), 0)"
    n_retrieved = "size(array_distinct(doc_ids))"
    metric_cols = named(
        recall=f"{n_matched} / {n_relevant}",
        is_exact=f"2 * {n_matched} = {n_relevant} + {n_retrieved}",
    )
    return aligned.select("*", *metric_cols)


def aggregate_retrieval_metrics(
    query_metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_questions`` and the mean ``recall``, ``hit_rate`` and ``exact_match``."""
    return query_metrics.groupBy(*by).agg(
        *named(
            n_questions="count(recall)",
            recall="avg(recall)",
            hit_rate="avg(int(recall > 0))",
            exact_match="avg(int(is_exact))",
        )
    )


def recall_at_k(ranked: DataFrame, judgements: DataFrame) -> DataFrame:
    """Compute the mean fraction of each question's ground-truth ids that were retrieved."""
    return aggregate_retrieval_metrics(
        with_retrieval_metrics(align_judgements(ranked, judgements))
    ).select("recall")


def exact_match(ranked: DataFrame, judgements: DataFrame) -> DataFrame:
    """Compute the fraction of questions whose retrieved and ground-truth id sets are equal."""
    return aggregate_retrieval_metrics(
        with_retrieval_metrics(align_judgements(ranked, judgements))
    ).select("exact_match")


def retrieval_report(
    queries: DataFrame,
    docs: DataFrame,
    judgements: DataFrame,
    k: int = 3,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Run and evaluate an exact search, returning ``q_id, gt_ids, doc_ids, recall, is_exact``.

    Every query and every judged question gets a row. Invalid query and document vectors are
    excluded from the search.
    """
    hits = search_top_k(
        filter_valid_vectors(queries, width=width),
        filter_valid_vectors(docs, width=width),
        k,
    )
    ranked = ranked_lists(hits, queries).drop("scores")
    return with_retrieval_metrics(
        align_judgements(ranked, judgements.select("q_id", "gt_ids"), "full")
    )


def evaluate_against_ground_truth(
    hits: DataFrame, ground_truth: DataFrame, col: str, k: int
) -> DataFrame:
    """Compare each query's hits with the ranked ground-truth ids in the text column ``col``.

    Returns ``true_doc_ids``, ``top_doc_ids``, the size of their intersection (``n_listed``), and
    ``is_exact``: whether the hits equal the first ``k`` ground-truth ids, ignoring order.
    """
    ground_truth = ground_truth.select(
        "q_id", listed_ids(quoted(col)).alias("true_doc_ids")
    )
    top_ids_sql = "coalesce(doc_ids, array()) AS top_doc_ids"
    aligned = ground_truth.join(ranked_lists(hits), "q_id", "left").selectExpr(
        "q_id", "true_doc_ids", top_ids_sql
    )
    metric_cols = named(
        n_listed="size(array_intersect(top_doc_ids, true_doc_ids))",
        is_exact=f"sort_array(top_doc_ids) = sort_array(slice(true_doc_ids, 1, {k:d}))",
    )
    return aligned.select("*", *metric_cols)


def recall_by_depth(hits: DataFrame, judgements: DataFrame, max_k: int) -> DataFrame:
    """Apply ``aggregate_retrieval_metrics`` to the top ``k`` hits for ``k`` from 1 to ``max_k``."""
    top_k = (
        align_judgements(ranked_lists(hits), judgements)
        .selectExpr("gt_ids", "doc_ids", f"explode(sequence(1, {max_k:d})) AS k")
        .selectExpr("k", "gt_ids", "slice(doc_ids, 1, k) AS doc_ids")
    )
    depths = hits.sparkSession.range(1, max_k + 1, 1, 1).selectExpr("int(id) AS k")
    return aggregate_retrieval_metrics(
        union_by_name(with_retrieval_metrics(top_k), depths), ["k"]
    )


def compare_searches(
    trials: Sequence[DataFrame],
    exact_hits: DataFrame,
    judgements: DataFrame,
    tie_tolerance: float = 1e-6,
) -> DataFrame:
    """Compare the hits of several searches, indexed by ``trial``, with an exact search baseline.

    ``exact_agreement`` counts the hits scoring at least the query's lowest exact score, within
    ``tie_tolerance``, as a fraction of the exact hits. ``judged_recall`` is recall against the
    judgements, and ``recall_lost`` is its drop from the baseline.
    """
    baseline = with_retrieval_metrics(
        align_judgements(ranked_lists(exact_hits), judgements, "full")
    ).selectExpr(
        f"explode(sequence(0, {len(trials) - 1})) AS trial",
        "q_id",
        "gt_ids",
        "scores AS exact_scores",
        "recall AS exact_recall",
    )
    trial_hits = (
        union_by_name(
            *(
                hits.withColumn("trial", F.lit(index))
                for index, hits in enumerate(trials)
            )
        )
        .groupBy("trial", "q_id")
        .agg(*named(doc_ids="collect_list(doc_id)", scores="collect_list(score)"))
    )
    aligned = baseline.join(trial_hits, ["trial", "q_id"], "left")
    query_metrics = with_retrieval_metrics(
        aligned.withColumn("doc_ids", F.expr("coalesce(doc_ids, array())"))
    )
    n_matched = f"array_size(filter(scores, s -> s >= array_min(exact_scores) - {tie_tolerance}))"
    return query_metrics.groupBy("trial").agg(
        *named(
            exact_agreement=f"try_divide(sum({n_matched}), sum(array_size(exact_scores)))",
            judged_recall="avg(recall)",
            recall_lost="avg(exact_recall - recall)",
        )
    )


def explode_judgements(judgements: DataFrame) -> DataFrame:
    """Return one ``q_id, doc_id`` row per ground-truth id."""
    return judgements.selectExpr("q_id", "explode(gt_ids) AS doc_id")


def rank_relevant_docs(
    queries: DataFrame, docs: DataFrame, judgements: DataFrame
) -> DataFrame:
    """Return each relevant document's ``score`` and ``doc_rank`` in its query's full ranking."""
    ranks = rank_pairs_in_corpus(
        score_pairs(explode_judgements(judgements), queries, docs), docs
    )
    return ranks.select("q_id", "doc_id", "score", "doc_rank")


def recall_bounds(
    queries: DataFrame, docs: DataFrame, judgements: DataFrame, k: int = 3
) -> DataFrame:
    """Compute the worst-case and best-case recall at ``k`` over all ways to break score ties."""
    last_hits = (
        search_top_k(queries, docs, k)
        .groupBy("q_id")
        .agg(
            *named(
                n_hits="count(*)", doc_id="max_by(doc_id, hit_rank)", score="min(score)"
            )
        )
    )
    last_hits = checkpoint(last_hits)
    cutoffs = rank_pairs_in_corpus(
        last_hits.join(queries.hint("merge"), "q_id"), docs
    ).selectExpr("q_id", "score AS cut_score", "n_above", "n_tied")
    relevant_scores = (
        score_pairs(explode_judgements(judgements), queries, docs)
        .groupBy("q_id")
        .agg(*named(n_true="count(*)", scores="collect_list(score)"))
    )
    relevant_above, relevant_tied = (
        f"size(filter(scores, score -> score {op} cut_score))" for op in ">="
    )
    remaining_slots = "(n_hits - n_above)"
    bounds = named(
        recall_worst=f"({relevant_above} + greatest({remaining_slots} - (n_tied - {relevant_tied}), 0)) / n_true",
        recall_best=f"({relevant_above} + least({remaining_slots}, {relevant_tied})) / n_true",
    )
    joined = cutoffs.join(last_hits.select("q_id", "n_hits"), "q_id").join(
        relevant_scores, "q_id"
    )
    return joined.select(*cutoffs.columns, *bounds)


def audit_judgements(
    questions: DataFrame, docs: DataFrame, col: str = "gt_doc_ids"
) -> DataFrame:
    """Flag data quality issues that distort recall.

    Reports invalid tokens, duplicate ids, ids missing from ``docs`` and duplicate questions.
    ``questions`` must contain ``q_id``, ``question`` and the id list column ``col``.
    """
    n_parsed_ids = F.size(listed_ids(quoted(col)))
    parsed = parse_id_list(questions, col).select(
        "q_id",
        "question",
        "gt_ids",
        *named(
            n_bad_tokens=F.size(tokens(quoted(col))) - n_parsed_ids,
            n_repeated_ids=n_parsed_ids - F.size("gt_ids"),
        ),
    )
    corpus_ids = checkpoint(docs.select("doc_id"))
    missing_ids = (
        lookup_join(explode_judgements(parsed), corpus_ids, ["doc_id"], "left_anti")
        .groupBy("q_id")
        .agg(*named(unreachable_ids="sort_array(collect_list(doc_id))"))
    )
    duplicate_questions = (
        questions.groupBy("question")
        .agg(*named(first_q_id="min(q_id)", n="count(*)"))
        .filter("n > 1 AND question IS NOT NULL")
    )
    return (
        lookup_join(parsed, checkpoint(duplicate_questions), ["question"], "left")
        .join(missing_ids, "q_id", "left")
        .selectExpr(
            "q_id",
            "gt_ids",
            "n_bad_tokens",
            "n_repeated_ids",
            "coalesce(unreachable_ids, array()) AS unreachable_ids",
            "coalesce(first_q_id, q_id) AS first_q_id",
        )
    )

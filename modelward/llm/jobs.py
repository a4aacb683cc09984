"""Jobs that run the text operators on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) for a subset of the documents, ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, label), each stored as ``<name>.parquet``.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.sql import named
from modelward.llm.collocations import mine_collocations
from modelward.llm.columns import word_count
from modelward.llm.exact_dedup import find_exact_duplicates
from modelward.llm.hard_negatives import mine_hard_negatives
from modelward.llm.html_extraction import extract_main_text, fit_weights
from modelward.llm.integer_vectors import quantize
from modelward.llm.line_dedup import drop_lines, find_recurring_lines
from modelward.llm.max_score import top_inner_products
from modelward.llm.mixing import MixPlan, sample_mix, plan_mix
from modelward.llm.near_dedup import find_near_duplicates
from modelward.llm.packing import tokenize_and_chunk, pack_chunks
from modelward.llm.pseudo_likelihood import fit_and_score
from modelward.llm.quality import fit_log_ratios, score_quality
from modelward.llm.tokenizing import load_tokenizer_json
from modelward.llm.toxicity import fit_toxicity, score_toxicity
from modelward.llm.url_filter import Rule, compute_host_scores, classify_urls
from modelward.operators.joins import lookup_join
from modelward.workspace import checkpoint, repartition_across_cores

__all__ = [
    "url_verdicts",
    "page_texts",
    "texts_without_boilerplate",
    "quality_verdicts",
    "toxicity_scores",
    "pseudo_likelihood_scores",
    "exact_duplicate_groups",
    "near_duplicate_groups",
    "source_mix",
    "packed_pieces",
    "collocations",
    "top_matches",
    "hard_negatives",
]

# Among duplicates, the document with the highest id is assumed to be the most recent.
DEDUP_KEEP_STRATEGY = "largest"

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2

# Embedding components are quantized with a step size of 1 / VECTOR_SCALE.
VECTOR_SCALE = 256
QUERY_PREDICATE = "vec_id % 50 = 0"

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with byte-identical text and mark which one to keep in each group."""
    return find_exact_duplicates(_read_texts(spark, data_dir), keep=DEDUP_KEEP_STRATEGY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, similarity >= 75%)."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third are ``held_out`` and excluded from training."""
    docs = _read_texts(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("toxic IN (0, 1)")
        .filter(~held_out)
    )
    # Treat documents with conflicting labels as toxic.
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(lookup_join(docs, labels, ["doc_id"]))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    return pack_with_checksums(_read_texts(spark, data_dir))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents, keeping each chunk's checksum instead of its token ids."""
    return pack_chunks(_build_document_chunks(docs).drop("ids"))


def pack_with_ids(docs: DataFrame) -> DataFrame:
    """Pack documents, keeping both each chunk's token ``ids`` and their checksum."""
    return pack_chunks(_build_document_chunks(docs))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with an article element."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_weights(pages)).drop("html")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document."""
    docs = _read_texts(spark, data_dir)
    return drop_lines(docs, find_recurring_lines(docs))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model fitted on the same corpus."""
    return fit_and_score(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs, data_dir)).drop("text")


def fit_quality_model(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit the quality model. The trusted set is the documents whose quality labels are all 1."""
    labels_by_doc = read_corpus_table(docs.sparkSession, data_dir, "labels").groupBy(
        "doc_id"
    )
    trusted_ids = (
        labels_by_doc.agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
        .select("doc_id")
    )
    docs = docs.select("doc_id", "text")
    return fit_log_ratios(lookup_join(docs, trusted_ids, ["doc_id"], "semi"), docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by explicit rule or by its host's link-graph score."""
    pages = read_corpus_table(spark, data_dir, "pages")
    host_scores = compute_host_scores(pages, URL_RULES)
    return classify_urls(pages.select("page_id", "url"), URL_RULES, host_scores).drop(
        "url"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    row_id = F.monotonically_increasing_id()
    derived_cols = named(size=word_count("text"), key=document_key(), row=row_id)
    doc_sizes = checkpoint(
        repartition_across_cores(docs).select("doc_id", "source", *derived_cols)
    )
    plan = plan_source_mix(doc_sizes, F.col("size"), F.col("key"))
    samples_by_row = sample_mix(doc_sizes, plan, F.col("key")).groupBy("row")
    sample_totals = samples_by_row.agg(
        *named(taken="sum(size)", first_shard="min(shard)")
    )
    targets = F.broadcast(plan.targets())
    joined = doc_sizes.join(sample_totals, "row", "left").join(
        targets, doc_sizes.source.eqNullSafe(targets.source)
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "first_shard",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (two to four words, minimum count 30)."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every 50th vector."""
    vectors = _with_quantized_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    hits = top_inner_products(vectors.filter(QUERY_PREDICATE), vectors)
    return hits.withColumnRenamed("hit_id", "vec_id")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every 50th vector."""
    return build_hard_negatives(read_corpus_table(spark, data_dir, "embeddings"))


def build_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Run the ``hard_negatives`` job on any DataFrame of ``vec_id, embedding, label``."""
    vectors = _with_quantized_vectors(embeddings)
    return mine_hard_negatives(vectors.filter(QUERY_PREDICATE), vectors)


def document_key() -> Column:
    """Return a hash key that distinguishes documents in the mix despite NULL or duplicate ids."""
    return F.xxhash64("doc_id", "text")


def plan_source_mix(docs: DataFrame, size: Column, key: Column) -> MixPlan:
    """Build the sampling plan for the production source mix."""
    return plan_mix(
        docs, SOURCE_WEIGHTS, size, key, total_share=MIX_SHARE, max_repeats=MAX_REPEATS
    )


def _build_document_chunks(docs: DataFrame) -> DataFrame:
    chunks = tokenize_and_chunk(docs, load_tokenizer_json(TOKENIZER_FILE), EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _with_quantized_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.withColumn("vector", quantize("embedding", VECTOR_SCALE))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

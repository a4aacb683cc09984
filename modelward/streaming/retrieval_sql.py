"""DuckDB reference queries for the output of the retrieval streams after all input is processed."""

from modelward.plans.inputs_sql import FULL_RANKING
from modelward.plans.retrieval_sql import top_k_sql

QUERY_HITS = f"""
SELECT q_id, doc_rank::INT AS hit_rank, doc_id, score FROM {FULL_RANKING} WHERE doc_rank <= 3
"""

NEIGHBOUR_LISTS = f"SELECT * FROM {top_k_sql(5)}"

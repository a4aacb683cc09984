"""DuckDB reference queries for the file manifest, mirror verification and release summary."""

from modelward.plans.inputs_sql import label_rate, terms

FILE_MANIFEST = """
SELECT store, file_path, octet_length(payload) AS n_bytes, sha256(payload) AS sha256
FROM dataset_files
"""

MIRROR_STATUS = """
SELECT file_path, octet_length(o.payload) AS origin_bytes, octet_length(m.payload) AS mirror_bytes,
       CASE WHEN m.payload IS NULL THEN 'missing' WHEN o.payload IS NULL THEN 'unexpected'
            WHEN origin_bytes != mirror_bytes THEN 'size_differs'
            WHEN o.payload != m.payload THEN 'content_differs' ELSE 'ok' END AS status
FROM (FROM dataset_files WHERE store = 'origin') o
FULL JOIN (FROM dataset_files WHERE store = 'mirror') m USING (file_path)
"""

DAMAGED_RANGES = """
WITH files AS (
    FROM dataset_files
    QUALIFY row_number() OVER (PARTITION BY store, file_path ORDER BY file_id DESC) = 1
), ranges AS (
    SELECT store, file_path, unnest(list_transform(
        range(0, greatest(octet_length(payload), 1), 4096),
        lambda n: {'start': n, 'content': payload[n + 1:n + 4096]}
    ), recursive := true)
    FROM files
)
SELECT file_path, start,
       octet_length(o.content) AS origin_bytes, octet_length(m.content) AS mirror_bytes,
       CASE WHEN m.content IS NULL THEN 'missing' WHEN o.content IS NULL THEN 'unexpected'
            WHEN origin_bytes != mirror_bytes THEN 'size_differs'
            ELSE 'content_differs' END AS status
FROM (FROM ranges WHERE store = 'origin') o
FULL JOIN (FROM ranges WHERE store = 'mirror') m USING (file_path, start)
WHERE o.content IS DISTINCT FROM m.content
"""

_EMBEDDING_SHAPE_SQL = "[count(embedding), coalesce(max(len(embedding)), 0)]"

DATASET_SUMMARY = f"""
SELECT {label_rate("patients")} AS readmission_positive_rate,
       {label_rate("patients_shifted")} AS shifted_positive_rate,
       (SELECT count(*) FROM (SELECT DISTINCT {terms("text")} FROM guide_docs)) AS n_terms,
       (SELECT {_EMBEDDING_SHAPE_SQL} FROM doc_vectors) AS doc_embeddings_shape,
       (SELECT {_EMBEDDING_SHAPE_SQL} FROM query_vectors) AS query_embeddings_shape
"""

"""DuckDB SQL for the expected contents of exported and unpacked files."""


def _quote_csv_field(column: str) -> str:
    return f"""coalesce('"' || replace({column}, '"', '""') || '"', '')"""


_GUIDE_RECORD = f"concat_ws(',', doc_id, {_quote_csv_field('title')}, {_quote_csv_field('text')}) || chr(10)"

# Build the full file content so that the checksum verifies the export byte for byte.
GUIDES_FILE = f"""
WITH file AS (
    SELECT concat('doc_id,title,text', chr(10), string_agg({_GUIDE_RECORD}, '' ORDER BY doc_id))
           AS content
    FROM guide_docs
)
SELECT doc_id, nullif(title, '') AS title, nullif(text, '') AS text,
       (SELECT strlen(content) FROM file) AS n_bytes, (SELECT sha256(content) FROM file) AS sha256
FROM guide_docs
"""

UNPACKED_FILES = """
WITH origin AS (
    SELECT file_path, payload, string_split(file_path, '/') AS names,
           strlen(file_path) <= 900 AND NOT contains(file_path, chr(0))
           AND NOT list_has_any(names, ['', '.', '..'])
           AND list_max(list_transform(names, lambda name: strlen(name))) <= 255 AS is_plain
    FROM dataset_files
    WHERE store = 'origin'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY file_id DESC) = 1
), folders AS (
    SELECT array_to_string(names[1:depth], '/') AS path
    FROM (SELECT names, unnest(range(1, len(names))) AS depth FROM origin WHERE is_plain)
), written AS (
    SELECT file_path, if(is_plain AND file_path NOT IN (FROM folders), payload, NULL) AS content
    FROM origin
)
SELECT file_path, if(content IS NULL, 'missing', 'ok') AS status,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM written
"""

"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# Covers only the URL verdicts decided by explicit rules; URLs matching no rule get a NULL verdict.
URL_RULE_MATCHES = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), suffixes AS (
    SELECT lang, unnest(list_transform(words, lambda word, place: words[place:place + 3])) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words[1:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS size FROM suffixes)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 30
), weakest AS (
    SELECT cut.lang, phrase, a, head.f AS l, rest.f AS r,
           (2000000 * a::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) cut
    JOIN counts head ON head.lang = cut.lang AND head.words = cut.words[1:k]
    JOIN counts rest ON rest.lang = cut.lang AND rest.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, phrase ORDER BY score, k) = 1
)
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = weakest.lang AND longer.phrase != weakest.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
      AND 100 * longer.a >= 80 * weakest.a
)
QUALIFY rank <= 2000
"""

_SCORED_PAIRS_CTE = """
vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM {table}
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, q.label = c.label AS is_alike,
           coalesce(list_sum(list_transform(q.vector, lambda x, place: x * c.vector[place])), 0)
               ::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0
)"""

TOP_MATCHES = f"""
WITH {_SCORED_PAIRS_CTE.format(table="embeddings")}
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM pairs
WHERE vec_id != query_id
QUALIFY rank <= 5
"""

# Hard negatives query for any ``{table}`` with the same schema as ``embeddings``.
HARD_NEGATIVES_TEMPLATE = f"""
WITH {_SCORED_PAIRS_CTE}, positives AS (
    FROM pairs
    WHERE is_alike AND vec_id != query_id
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.query_id AS anchor_id, p.vec_id AS positive_id,
       row_number() OVER (
           PARTITION BY p.query_id, p.vec_id ORDER BY n.score DESC, n.vec_id
       )::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p
JOIN pairs n ON n.query_id = p.query_id AND NOT n.is_alike
            AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

HARD_NEGATIVES = HARD_NEGATIVES_TEMPLATE.format(table="embeddings")

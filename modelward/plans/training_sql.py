"""DuckDB SQL for the stratified train/test split and feature preparation."""

from modelward.sources.schemas import FEATURES

STRATIFIED_SPLIT = """
WITH labelled AS (SELECT patient_id, readmitted_30d FROM patients WHERE readmitted_30d IN (0, 1)),
classes AS (
    SELECT readmitted_30d, count(*) AS m, sum(m) OVER () AS n, n * 4 // 5 AS places
    FROM labelled GROUP BY readmitted_30d
),
quotas AS (
    SELECT readmitted_30d,
           m * places // n + (row_number() OVER (ORDER BY m * places % n DESC, readmitted_30d)
                              <= places - sum(m * places // n) OVER ())::INT AS quota
    FROM classes
)
SELECT patient_id, readmitted_30d,
       if(row_number() OVER (PARTITION BY readmitted_30d ORDER BY sha256('42:' || patient_id))
          <= quota, 'train', 'test') AS split
FROM labelled JOIN quotas USING (readmitted_30d)
"""

PREPARED_FEATURES = f"""
WITH parts AS ({STRATIFIED_SPLIT}),
cells AS (
    SELECT patient_id, split, unnest(range({len(FEATURES)})) AS place,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS raw
    FROM patients JOIN parts USING (patient_id)
),
medians AS (
    SELECT place, coalesce(median(raw) FILTER (split = 'train' AND isfinite(raw)), 0) AS middle
    FROM cells GROUP BY place
),
filled AS (SELECT *, if(isfinite(raw), raw, middle) AS x FROM cells JOIN medians USING (place)),
moments AS (
    SELECT place, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM filled WHERE split = 'train' GROUP BY place
),
vectors AS (
    SELECT patient_id, list(coalesce((x - mean) / scale, x) ORDER BY place) AS features
    FROM filled LEFT JOIN moments USING (place) GROUP BY patient_id
)
SELECT patient_id, split, readmitted_30d, features,
       CASE WHEN split = 'train' THEN count(*) OVER (PARTITION BY split)
            / count(DISTINCT readmitted_30d) OVER (PARTITION BY split)
            / count(*) OVER (PARTITION BY split, readmitted_30d) END AS weight
FROM parts JOIN vectors USING (patient_id)
"""

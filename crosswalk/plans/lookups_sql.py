"""Reference SQL (DuckDB dialect) for alias searches."""

from crosswalk.plans.matching_sql import VALID_VECTORS_CTE, _distance

ALIAS_LOOKUPS = f"""
WITH {VALID_VECTORS_CTE},
probes AS (
    SELECT q.*, coalesce(q.top_k, 50) AS k, v.alias AS probe_alias, v.embedding AS probe
    FROM lookup_requests q JOIN valid v ON lower(v.alias) LIKE q.pattern
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY v.platform, v.alias, v.record_id) = 1
),
scored AS (
    SELECT p.request_id, p.k, p.max_distance, p.probe_alias, r.platform, r.alias, r.record_id, {_distance('p.probe', 'r.embedding')} AS distance
    FROM probes p CROSS JOIN valid r
),
near AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 9), platform, alias, record_id) AS rank
    FROM scored QUALIFY rank <= k
),
best AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY request_id, platform ORDER BY rank) = 1)
SELECT request_id, probe_alias AS query_user_alias, platform, record_id, alias AS closest_match_alias, distance
FROM best WHERE max_distance IS NULL OR distance <= max_distance
"""

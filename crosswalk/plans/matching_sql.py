"""Reference SQL (DuckDB dialect) for the matching queries, one constant per result.

Each constant reads the input tables as views named after them and states
the result directly, with a full cross join where the Spark job tiles the
work. Tests run both and compare; the SQL is the plain statement of what
the Spark plans compute.
"""

# Rows whose vector can take part in matching, with their master id.
VALID_VECTORS_CTE = """
valid AS (
    SELECT *,
        md5(coalesce(alias, '') || coalesce(bio, '') || coalesce(email, '')
            || coalesce(region, '') || coalesce(city, '')) AS master_id
    FROM profile_vectors
    WHERE embedding IS NOT NULL AND len(embedding) > 0
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
)"""


def _distance(a: str, b: str) -> str:
    raw = (
        f"1 - list_dot_product({a}, {b}) / "
        f"(sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})))"
    )
    return f"(CASE WHEN {raw} < 0 THEN 0.0 ELSE {raw} END)"


def _tier(count: str, mean: str) -> str:
    return (
        f"CASE WHEN {count} >= 3 AND {mean} < 0.2 THEN 'High' "
        f"WHEN {count} >= 2 AND {mean} < 0.3 THEN 'Medium' ELSE 'Low' END"
    )


RECORD_FINGERPRINT = """
SELECT record_id,
    md5(coalesce(alias, '') || coalesce(bio, '') || coalesce(email, '')
        || coalesce(region, '') || coalesce(city, '')) AS master_id
FROM profile_vectors
"""

INVALID_VECTORS = """
SELECT record_id, platform, alias,
    CASE WHEN embedding IS NULL THEN 'null'
         WHEN len(embedding) = 0 THEN 'empty'
         WHEN NOT list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'non_finite'
         WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
    END AS reason
FROM profile_vectors
WHERE reason IS NOT NULL
"""

DISTINCT_ANCHORS = f"""
WITH {VALID_VECTORS_CTE}
SELECT DISTINCT master_id, embedding FROM valid
"""

ALL_PAIRS_DISTANCE = f"""
WITH {VALID_VECTORS_CTE},
anchors AS (SELECT DISTINCT master_id, embedding FROM valid)
SELECT a.master_id AS query_id, r.record_id, r.platform, {_distance('a.embedding', 'r.embedding')} AS distance
FROM anchors a CROSS JOIN valid r
"""

# Winner per master id and platform: nearest valid row to any of the id's vectors.
WINNERS_CTE = f"""
{VALID_VECTORS_CTE},
anchors AS (SELECT DISTINCT master_id, embedding FROM valid),
pairs AS (
    SELECT a.master_id, r.record_id, r.platform, r.alias, r.bio, r.email, r.region, r.city,
        {_distance('a.embedding', 'r.embedding')} AS distance
    FROM anchors a CROSS JOIN valid r
),
winners AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY master_id, platform ORDER BY round(distance, 9), alias, record_id) = 1
)"""

BEST_PER_ANCHOR_PLATFORM = f"""
WITH {WINNERS_CTE}
SELECT master_id, platform, record_id, alias, distance FROM winners
"""

MASTER_RECORDS = f"""
WITH {WINNERS_CTE},
grouped AS (
    SELECT master_id,
        list({{'platform': platform, 'alias': alias, 'bio': bio, 'email': email, 'region': region,
               'city': city, 'distance': distance, 'rank': 1::BIGINT}} ORDER BY platform) AS platform_records,
        count(DISTINCT platform)::BIGINT AS platform_count,
        min(distance) AS best_match_distance,
        avg(distance) AS avg_match_distance
    FROM winners GROUP BY master_id
)
SELECT *, {_tier('platform_count', 'avg_match_distance')} AS confidence_score FROM grouped
"""

MASTER_RECORDS_WITHIN_DISTANCE = f"""
WITH {WINNERS_CTE},
grouped AS (
    SELECT master_id,
        count(*) FILTER (WHERE distance <= 0.3)::BIGINT AS platform_count,
        min(distance) FILTER (WHERE distance <= 0.3) AS best_match_distance,
        avg(distance) FILTER (WHERE distance <= 0.3) AS avg_match_distance
    FROM winners GROUP BY master_id
)
SELECT *, {_tier('platform_count', 'avg_match_distance')} AS confidence_score FROM grouped
"""

CONFIDENCE_SUMMARY = f"""
WITH {WINNERS_CTE},
grouped AS (
    SELECT master_id, count(DISTINCT platform)::BIGINT AS platform_count, avg(distance) AS mean_distance
    FROM winners GROUP BY master_id
)
SELECT {_tier('platform_count', 'mean_distance')} AS confidence_score, platform_count,
    count(*)::BIGINT AS master_records
FROM grouped GROUP BY ALL
"""

FILTER_ALIAS = """
SELECT record_id, platform, alias FROM profile_vectors WHERE lower(alias) LIKE '%lab%'
"""

PROBE_CTE = f"""
{VALID_VECTORS_CTE},
probe AS (
    SELECT * FROM valid WHERE lower(alias) LIKE '%tidewatch%'
    ORDER BY platform, alias, record_id LIMIT 1
),
scored AS (
    SELECT r.*, {_distance('p.embedding', 'r.embedding')} AS distance, p.alias AS probe_alias
    FROM valid r CROSS JOIN probe p
)"""

PICK_PROBE = f"""
WITH {PROBE_CTE}
SELECT record_id, platform, alias FROM probe
"""


def _top(k: int) -> str:
    return f"""
top AS (
    SELECT *, row_number() OVER (ORDER BY round(distance, 9), platform, alias, record_id)::BIGINT AS rank
    FROM scored QUALIFY rank <= {k}
),
first_per_platform AS (
    SELECT * FROM top QUALIFY row_number() OVER (PARTITION BY platform ORDER BY rank) = 1
)"""


VECTOR_SEARCH = f"""
WITH {PROBE_CTE}, {_top(50)}
SELECT record_id, platform, alias, distance, rank FROM top
"""

BEST_PER_PLATFORM = f"""
WITH {PROBE_CTE}
SELECT platform, record_id, alias, distance FROM scored
QUALIFY row_number() OVER (PARTITION BY platform ORDER BY round(distance, 9), alias, record_id) = 1
"""

CLOSEST_MATCHES = f"""
WITH {PROBE_CTE}, {_top(50)}
SELECT probe_alias AS query_user_alias, platform, alias AS closest_match_alias, bio, email, region, city, distance
FROM first_per_platform ORDER BY distance, platform
"""

MASTER_RECORD = f"""
WITH {PROBE_CTE}, {_top(5)},
agg AS (
    SELECT
        list({{'platform': platform, 'alias': alias, 'bio': bio, 'email': email, 'region': region,
               'city': city, 'distance': distance, 'rank': 1::BIGINT}} ORDER BY platform) AS platform_records,
        count(DISTINCT platform)::BIGINT AS platform_count,
        min(distance) AS best_match_distance,
        avg(distance) AS avg_match_distance
    FROM first_per_platform
)
SELECT (SELECT alias FROM probe) AS master_alias, platform_records, platform_count,
    best_match_distance, avg_match_distance,
    {_tier('platform_count', 'avg_match_distance')} AS confidence_score
FROM agg
"""

# Every valid record as its own probe, with the k-nearest cut.
def _all_probes_top(k: int) -> str:
    return f"""
{VALID_VECTORS_CTE},
scored AS (
    SELECT p.record_id AS probe_record_id, r.record_id, r.platform, r.alias,
        {_distance('p.embedding', 'r.embedding')} AS distance
    FROM valid p CROSS JOIN valid r
),
top AS (
    SELECT *, row_number() OVER (PARTITION BY probe_record_id
                                 ORDER BY round(distance, 9), platform, alias, record_id) AS rank
    FROM scored QUALIFY rank <= {k}
),
first_per_platform AS (
    SELECT * FROM top QUALIFY row_number() OVER (PARTITION BY probe_record_id, platform ORDER BY rank) = 1
)"""


CLOSEST_MATCHES_ALL = f"""
WITH {_all_probes_top(50)}
SELECT probe_record_id, platform, record_id AS match_record_id, distance FROM first_per_platform
"""

MASTER_RECORDS_TOP5 = f"""
WITH {_all_probes_top(5)},
grouped AS (
    SELECT probe_record_id AS record_id, count(*)::BIGINT AS platform_count,
        min(distance) AS best_match_distance, avg(distance) AS avg_match_distance
    FROM first_per_platform GROUP BY probe_record_id
)
SELECT *, {_tier('platform_count', 'avg_match_distance')} AS confidence_score FROM grouped
"""

# nearest(a, P) for every valid record a and every platform P other than a's.
NEAREST_OTHER_CTE = f"""
{VALID_VECTORS_CTE},
links AS (
    SELECT a.record_id AS a_id, a.platform AS a_platform, r.record_id AS b_id, r.platform AS b_platform,
        {_distance('a.embedding', 'r.embedding')} AS distance
    FROM valid a JOIN valid r ON r.platform <> a.platform
    QUALIFY row_number() OVER (PARTITION BY a.record_id, r.platform
                               ORDER BY round(distance, 9), r.alias, r.record_id) = 1
)"""

RECIPROCAL_MATCHES = f"""
WITH {NEAREST_OTHER_CTE}
SELECT l.a_id AS record_id_a, l.b_id AS record_id_b, l.a_platform AS platform_a, l.b_platform AS platform_b, l.distance
FROM links l JOIN links m ON m.a_id = l.b_id AND m.b_platform = l.a_platform AND m.b_id = l.a_id
WHERE l.a_id < l.b_id
"""

FINGERPRINT_COLLISIONS = """
WITH v AS (
    SELECT *,
        md5(coalesce(alias, '') || coalesce(bio, '') || coalesce(email, '')
            || coalesce(region, '') || coalesce(city, '')) AS master_id,
        embedding IS NOT NULL AND len(embedding) > 0
          AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
          AND list_bool_or(list_transform(embedding, lambda x: x <> 0)) AS is_valid
    FROM profile_vectors
)
SELECT master_id, count(*)::BIGINT AS records, count(DISTINCT platform)::BIGINT AS platforms,
    count(DISTINCT {'a': alias, 'b': bio, 'e': email, 'r': region, 'c': city})::BIGINT AS tuples,
    count(DISTINCT CASE WHEN coalesce(is_valid, false) THEN embedding END)::BIGINT AS vectors
FROM v GROUP BY master_id HAVING count(*) >= 2
"""

MATCH_QUALITY = f"""
WITH {NEAREST_OTHER_CTE},
truth AS (
    SELECT DISTINCT v.record_id, p.original_figure
    FROM valid v JOIN platform_profiles p
      ON p.platform = v.platform AND p.alias IS NOT DISTINCT FROM v.alias AND p.bio IS NOT DISTINCT FROM v.bio
     AND p.email IS NOT DISTINCT FROM v.email AND p.region IS NOT DISTINCT FROM v.region
     AND p.city IS NOT DISTINCT FROM v.city
),
judged AS (
    SELECT l.a_platform, l.b_platform,
        EXISTS (SELECT 1 FROM truth ta JOIN truth tb ON ta.original_figure = tb.original_figure
                WHERE ta.record_id = l.a_id AND tb.record_id = l.b_id) AS correct
    FROM links l
    WHERE l.a_id IN (SELECT record_id FROM truth) AND l.b_id IN (SELECT record_id FROM truth)
)
SELECT a_platform AS platform, b_platform AS match_platform, count(*)::BIGINT AS pairs,
    count(*) FILTER (WHERE correct)::BIGINT AS correct,
    (count(*) FILTER (WHERE correct))::DOUBLE / count(*) AS precision
FROM judged GROUP BY ALL
"""

ENTITY_CLUSTERS = f"""
WITH RECURSIVE {NEAREST_OTHER_CTE},
edges AS (
    SELECT a_id AS x, b_id AS y FROM links WHERE distance < 0.2
    UNION SELECT b_id AS x, a_id AS y FROM links WHERE distance < 0.2
),
reach(node, label) AS (
    SELECT record_id, record_id FROM valid
    UNION
    SELECT e.y, r.label FROM reach r JOIN edges e ON e.x = r.node
)
SELECT node AS record_id, min(label) AS cluster_id FROM reach GROUP BY node
"""

"""Reference SQL (DuckDB dialect) for the jobs on whole persons, one constant per result."""

from crosswalk.plans.matching_sql import ENTITY_CLUSTERS, MASTER_RECORDS, VALID_VECTORS_CTE, _tier

_CLUSTERED = f"""
{VALID_VECTORS_CTE},
c AS (SELECT v.*, k.cluster_id FROM valid v JOIN ({ENTITY_CLUSTERS}) k USING (record_id))"""

CLUSTER_MASTER_RECORDS = f"""
WITH {_CLUSTERED},
e AS (
    SELECT cluster_id, record_id, i, embedding[i] / sqrt(list_dot_product(embedding, embedding)) AS x
    FROM c, generate_series(1, 1000) g(i) WHERE i <= len(embedding)
),
centre AS (SELECT cluster_id, i, sum(x) AS s FROM e GROUP BY ALL),
near AS (
    SELECT record_id, greatest(0, 1 - sum(x * s) / any_value(n)) AS distance
    FROM e JOIN centre USING (cluster_id, i)
    JOIN (SELECT cluster_id, sqrt(sum(s * s)) AS n FROM centre GROUP BY ALL) USING (cluster_id)
    GROUP BY record_id
),
winners AS (
    SELECT * FROM c JOIN near USING (record_id)
    QUALIFY row_number() OVER (PARTITION BY cluster_id, platform ORDER BY round(distance, 9), alias, record_id) = 1
),
g AS (
    SELECT cluster_id,
        list({{'platform': platform, 'alias': alias, 'bio': bio, 'email': email, 'region': region, 'city': city,
              'distance': distance, 'rank': 1::BIGINT}} ORDER BY platform) AS platform_records,
        count(*) AS platform_count, min(distance) AS best_match_distance, avg(distance) AS avg_match_distance
    FROM winners GROUP BY cluster_id
)
SELECT cluster_id, (SELECT count(*) FROM c WHERE c.cluster_id = g.cluster_id) AS records, platform_records, platform_count,
    best_match_distance, avg_match_distance, {_tier('platform_count', 'avg_match_distance')} AS confidence_score
FROM g
"""


def _most_common(column: str) -> str:
    return (
        f"(SELECT {column} FROM c WHERE c.cluster_id = k.cluster_id AND {column} IS NOT NULL "
        f"GROUP BY {column} ORDER BY count(*) DESC, min(record_id) LIMIT 1) AS {column}"
    )


GOLDEN_PROFILES = f"""
WITH {_CLUSTERED}
SELECT cluster_id,
    (SELECT list(DISTINCT {{'platform': platform, 'alias': alias}}) FROM c WHERE c.cluster_id = k.cluster_id) AS accounts,
    {', '.join(_most_common(x) for x in ('bio', 'email', 'region', 'city'))}
FROM (SELECT DISTINCT cluster_id FROM c) k
"""

ENTITY_ACTIVITY = f"""
WITH {_CLUSTERED}, a AS (SELECT DISTINCT cluster_id, platform, alias FROM c)
SELECT cluster_id, count(DISTINCT (a.platform, a.alias)) AS accounts, count(p.platform) AS posts,
    coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(shares), 0)::BIGINT AS shares,
    coalesce(sum(comments), 0)::BIGINT AS comments, min(date) AS first_date, max(date) AS last_date
FROM a LEFT JOIN platform_posts p ON p.platform = a.platform AND p.alias = a.alias
GROUP BY cluster_id
"""

MASTER_RECORDS_BY_PLATFORM_PAIR = f"""
WITH m AS (SELECT master_id, confidence_score, unnest(platform_records) AS r FROM ({MASTER_RECORDS})),
near AS (SELECT master_id, confidence_score, r.platform AS platform FROM m WHERE r.distance <= 0.3)
SELECT a.platform AS platform_a, b.platform AS platform_b, a.confidence_score, count(*) AS master_records
FROM near a JOIN near b ON a.master_id = b.master_id AND a.platform < b.platform
GROUP BY ALL
"""

PROFILE_HISTORY = """
WITH rows AS (SELECT DISTINCT person_id, platform, load_no, alias, bio, email, region, city FROM profile_loads),
v AS (
    SELECT person_id, platform, load_no, unnest([
        {'a': 'alias', 'v': alias}, {'a': 'bio', 'v': bio}, {'a': 'email', 'v': email},
        {'a': 'region', 'v': region}, {'a': 'city', 'v': city}]) AS e
    FROM rows
)
SELECT x.person_id, x.platform, x.e.a AS attribute, x.load_no, y.e.v AS old_value, x.e.v AS new_value,
    (SELECT min(load_no) FROM v f WHERE f.person_id = x.person_id AND f.platform = x.platform AND f.e.a = x.e.a
        AND f.e.v IS NOT DISTINCT FROM y.e.v) AS old_first_load,
    (SELECT min(load_no) FROM v f WHERE f.person_id = x.person_id AND f.platform = x.platform AND f.e.a = x.e.a
        AND f.e.v IS NOT DISTINCT FROM x.e.v) AS new_first_load
FROM v x JOIN v y ON x.person_id = y.person_id AND x.platform = y.platform AND x.e.a = y.e.a
    AND y.load_no = (SELECT max(load_no) FROM rows r WHERE r.person_id = x.person_id AND r.platform = x.platform AND r.load_no < x.load_no)
WHERE x.e.v IS DISTINCT FROM y.e.v
"""

SHARED_CONTACTS = f"""
WITH entity AS (
    SELECT v.*, coalesce(k.cluster_id, v.record_id) AS cluster_id FROM profile_vectors v LEFT JOIN ({ENTITY_CLUSTERS}) k USING (record_id)
),
held AS (
    SELECT DISTINCT attribute, lower(regexp_replace(value, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS value, cluster_id
    FROM (SELECT 'email' AS attribute, email AS value, cluster_id FROM entity UNION ALL SELECT 'bio', bio, cluster_id FROM entity)
),
counted AS (
    SELECT *, min(cluster_id) OVER w AS linked_cluster_id, count(*) OVER w AS entities FROM held WHERE value <> ''
    WINDOW w AS (PARTITION BY attribute, value)
)
SELECT attribute, value, cluster_id, linked_cluster_id, entities FROM counted WHERE cluster_id <> linked_cluster_id
"""

ACCOUNT_TIMELINE = """
WITH dated AS (
    SELECT platform, alias, date_trunc('month', date)::DATE AS month,
        coalesce(likes, 0) + coalesce(shares, 0) + coalesce(comments, 0) AS r
    FROM platform_posts WHERE date IS NOT NULL
),
months AS (
    SELECT platform, alias, unnest(generate_series(min(month), (SELECT max(month) FROM dated), INTERVAL 1 MONTH))::DATE AS month
    FROM dated GROUP BY platform, alias
),
sums AS (
    SELECT m.platform, m.alias, m.month, count(d.r) AS posts, coalesce(sum(d.r), 0)::BIGINT AS reactions
    FROM months m LEFT JOIN dated d USING (platform, alias, month) GROUP BY ALL
)
SELECT *, posts - lag(posts) OVER w AS posts_change, reactions - lag(reactions) OVER w AS reactions_change
FROM sums WINDOW w AS (PARTITION BY platform, alias ORDER BY month)
"""

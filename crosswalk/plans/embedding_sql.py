"""Reference SQL (DuckDB dialect) for hashed profile vectors and the runs that match them.

Here the vector is computed the direct way, from each profile's full content
text, which the Spark job never builds.
"""

from crosswalk.plans.ingest_sql import POST_ROWS_CTE
from crosswalk.plans.matching_sql import _distance, _tier
from crosswalk.plans.profiles_sql import CONTENT

TOKEN = r"[\p{L}\p{N}]+"
NULLS_FIRST_ATTRS = "alias NULLS FIRST, bio NULLS FIRST, email NULLS FIRST, region NULLS FIRST, city NULLS FIRST"


def _unified(profiles: str, posts: str) -> str:
    """CTE ``u``: unified profiles (with content) over two relations, and ``emb``: their hashed vectors."""
    return f"""
u AS (
    SELECT p.platform, p.alias, p.bio, p.email, p.region, p.city,
        list({{'post': f.post, 'likes': f.likes, 'shares': f.shares, 'comments': f.comments, 'date': f.date}}
             ORDER BY f.post NULLS FIRST, f.likes NULLS FIRST, f.shares NULLS FIRST, f.comments NULLS FIRST, f.date NULLS FIRST) AS activities,
        string_agg(f.post, ' ' ORDER BY f.post) AS post_text
    FROM {profiles} p LEFT JOIN {posts} f ON f.platform = p.platform AND f.alias = p.alias
    GROUP BY ALL
),
u_id AS (SELECT *, {CONTENT} AS content, row_number() OVER () AS rid FROM u),
toks AS (SELECT rid, unnest(regexp_extract_all(lower(content), '{TOKEN}')) AS tok FROM u_id),
hashes AS (SELECT rid, ('0x' || substr(md5(tok), 1, 8))::UBIGINT AS h FROM toks),
sums AS (
    SELECT rid, (h % 64)::INTEGER AS b, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v
    FROM hashes GROUP BY ALL
),
maps AS (SELECT rid, map_from_entries(list({{'k': b, 'v': v}})) AS m FROM sums GROUP BY rid),
dense AS (SELECT rid, list_transform(range(64), lambda i: coalesce(m[i], 0)::DOUBLE) AS vec FROM maps),
normed AS (SELECT rid, vec, sqrt(list_dot_product(vec, vec)) AS n FROM dense),
emb AS (
    SELECT u_id.*, CASE WHEN normed.n > 0 THEN list_transform(normed.vec, lambda x: x / normed.n) END AS embedding
    FROM u_id LEFT JOIN normed USING (rid)
)"""


PROFILE_EMBEDDINGS = f"""
WITH {_unified('platform_profiles', 'platform_posts')}
SELECT platform, alias, bio, email, region, city, activities, embedding FROM emb
"""

def _master_records_of(profiles: str) -> str:
    """Master records of every fingerprint among the profiles of a relation."""
    return f"""
WITH {_unified(profiles, 'platform_posts')},
valid AS (
    SELECT *, md5(coalesce(alias, '') || coalesce(bio, '') || coalesce(email, '')
                  || coalesce(region, '') || coalesce(city, '')) AS master_id
    FROM emb WHERE embedding IS NOT NULL
),
anchors AS (SELECT DISTINCT master_id, embedding FROM valid),
pairs AS (
    SELECT a.master_id, r.platform, r.alias, r.bio, r.email, r.region, r.city,
        {_distance('a.embedding', 'r.embedding')} AS distance
    FROM anchors a CROSS JOIN valid r
),
winners AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY master_id, platform ORDER BY round(distance, 9), {NULLS_FIRST_ATTRS}) = 1
),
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


PROFILES_TO_MASTER_RECORDS = _master_records_of("platform_profiles")
REFRESH_MASTER_RECORDS = _master_records_of("(SELECT * FROM profile_loads WHERE load_no = (SELECT max(load_no) FROM profile_loads))")

PAYLOADS_TO_MASTER = f"""
WITH {POST_ROWS_CTE},
{_unified('profile_rows', 'post_rows')},
valid AS (SELECT * FROM emb WHERE embedding IS NOT NULL),
probe AS (
    SELECT * FROM valid WHERE lower(alias) LIKE '%vantaskov%'
    ORDER BY platform NULLS FIRST, {NULLS_FIRST_ATTRS} LIMIT 1
),
scored AS (
    SELECT r.*, {_distance('p.embedding', 'r.embedding')} AS distance
    FROM valid r CROSS JOIN probe p
),
top AS (
    SELECT *, row_number() OVER (ORDER BY round(distance, 9), platform NULLS FIRST, {NULLS_FIRST_ATTRS}) AS rank
    FROM scored QUALIFY rank <= 5
),
first_per_platform AS (
    SELECT * FROM top QUALIFY row_number() OVER (PARTITION BY platform ORDER BY rank) = 1
),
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

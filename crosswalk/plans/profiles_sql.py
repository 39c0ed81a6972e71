"""Reference SQL (DuckDB dialect) for profile assembly, one constant per result."""

JOIN_PROFILE_ACTIVITY = """
SELECT p.platform, p.alias, p.bio, p.email, p.region, p.city, f.post, f.likes, f.shares, f.comments, f.date
FROM platform_profiles p LEFT JOIN platform_posts f ON f.platform = p.platform AND f.alias = p.alias
"""

NEST_ACTIVITIES = f"""
SELECT platform, alias, bio, email, region, city,
    list({{'post': post, 'likes': likes, 'shares': shares, 'comments': comments, 'date': date}}
         ORDER BY post NULLS FIRST, likes NULLS FIRST, shares NULLS FIRST, comments NULLS FIRST, date NULLS FIRST) AS activities
FROM ({JOIN_PROFILE_ACTIVITY}) GROUP BY ALL
"""

# The GitHub view, in GitHub's own field names.
PLATFORM_USER_VIEWS = """
SELECT p.alias, p.bio, p.email, p.region, p.city,
    list({'repository': f.post, 'stars': f.likes, 'forks': f.shares, 'issues': f.comments, 'date': f.date}
         ORDER BY f.post NULLS FIRST, f.likes NULLS FIRST, f.shares NULLS FIRST, f.comments NULLS FIRST, f.date NULLS FIRST) AS activities
FROM platform_profiles p LEFT JOIN platform_posts f ON f.platform = p.platform AND f.alias = p.alias
WHERE p.platform = 'GitHub'
GROUP BY ALL
"""

# Stacking the five renamed views gives back the common-name nesting.
UNION_PLATFORMS = NEST_ACTIVITIES

POST_TEXT_CTE = f"""
texts AS (
    SELECT platform, alias, bio, email, region, city, string_agg(post, ' ' ORDER BY post) AS post_text,
        list({{'post': post, 'likes': likes, 'shares': shares, 'comments': comments, 'date': date}}
             ORDER BY post NULLS FIRST, likes NULLS FIRST, shares NULLS FIRST, comments NULLS FIRST, date NULLS FIRST) AS activities
    FROM ({JOIN_PROFILE_ACTIVITY}) GROUP BY ALL
)"""

JOIN_POST_TEXT = f"""
WITH {POST_TEXT_CTE}
SELECT platform, alias, bio, email, region, city, post_text FROM texts
"""

CONTENT = "platform || ' ' || alias || ' ' || bio || ' ' || email || ' ' || region || ' ' || city || ' ' || post_text"

PROFILE_CONTENT = f"""
WITH {POST_TEXT_CTE}
SELECT platform, alias, bio, email, region, city, {CONTENT} AS content FROM texts
"""

UNIFIED_PROFILES = f"""
WITH {POST_TEXT_CTE}
SELECT platform, alias, bio, email, region, city, activities, {CONTENT} AS content FROM texts
"""

UNIFIED_PROFILES_SKIP_NULLS = f"""
WITH {POST_TEXT_CTE}
SELECT platform, alias, bio, email, region, city, activities,
    concat_ws(' ', platform, alias, bio, email, region, city, post_text) AS content
FROM texts
"""

DUPLICATE_ALIAS_PROFILES = """
SELECT platform, alias,
    count(DISTINCT {'b': bio, 'e': email, 'r': region, 'c': city})::BIGINT AS tuples,
    count(DISTINCT original_figure)::BIGINT AS figures,
    count(*)::BIGINT AS rows
FROM platform_profiles GROUP BY ALL HAVING tuples >= 2
"""

ORPHAN_POSTS = """
SELECT platform, alias, count(*)::BIGINT AS posts, max(date) AS last_date
FROM platform_posts f
WHERE NOT EXISTS (SELECT 1 FROM platform_profiles p WHERE p.platform = f.platform AND p.alias = f.alias)
GROUP BY ALL
"""

# Unnesting the nested view gives back the profile-post join.
UNNEST_ACTIVITIES = JOIN_PROFILE_ACTIVITY

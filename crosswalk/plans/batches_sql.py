"""Reference SQL (DuckDB dialect) for typed batch loading and routing by platform."""

from crosswalk.plans.ingest_sql import _iso

DIMENSION_KEYS = "['alias', 'bio', 'original_figure', 'email', 'region', 'city']"
FACT_KEYS = "['platform', 'alias', 'post', 'likes', 'shares', 'comments', 'date']"
STRINGS = ("alias", "bio", "original_figure", "email", "region", "city", "platform", "post")
COUNTS = ("likes", "shares", "comments")


def _ty(c: str) -> str:
    return f"json_type(doc, '$.{c}')"


def _count(c: str) -> str:
    return (
        f"CASE WHEN {_ty(c)} IN ('BIGINT', 'UBIGINT') THEN try_cast(doc->>'$.{c}' AS BIGINT) "
        f"WHEN {_ty(c)} = 'VARCHAR' AND regexp_full_match(doc->>'$.{c}', '-?[0-9]+') "
        f"THEN try_cast(doc->>'$.{c}' AS BIGINT) END"
    )


def _ok_count(c: str) -> str:
    return f"({_ty(c)} IS NULL OR {_ty(c)} = 'NULL' OR ({_count(c)}) IS NOT NULL)"


_DATE_TEXT = "doc->>'$.date'"
_DATE = f"CASE WHEN {_ty('date')} = 'VARCHAR' THEN {_iso(_DATE_TEXT)} END"
_OK = " AND ".join(
    [f"coalesce({_ty(c)} IN ('VARCHAR', 'NULL'), true)" for c in STRINGS]
    + [_ok_count(c) for c in COUNTS]
    + [f"({_ty('date')} IS NULL OR {_ty('date')} = 'NULL' OR ({_DATE}) IS NOT NULL)"]
)

TYPED_CTE = f"""
k AS (
    SELECT *,
        CASE WHEN suffix(target, '_dimension') THEN {DIMENSION_KEYS} WHEN suffix(target, '_fact') THEN {FACT_KEYS} END AS allowed,
        CASE WHEN json_valid(row_json) AND json_type(row_json) = 'OBJECT' THEN row_json::JSON END AS doc
    FROM insert_batches
),
typed AS (
    SELECT batch_id, row_no, sent_at, target, row_json,
        coalesce(doc IS NOT NULL AND allowed IS NOT NULL
                 AND len(list_filter(json_keys(doc), lambda x: NOT list_contains(allowed, x))) = 0
                 AND {_OK}, false) AS accepted,
        {", ".join(f"CASE WHEN {_ty(c)} = 'VARCHAR' THEN doc->>'$.{c}' END AS {c}" for c in STRINGS[:6])},
        {", ".join(f"CASE WHEN {_ty(c)} = 'VARCHAR' THEN doc->>'$.{c}' END AS {c}" for c in STRINGS[6:])},
        {", ".join(f"{_count(c)} AS {c}" for c in COUNTS)},
        {_DATE} AS date
    FROM k
)"""

COLUMNS = "alias, bio, original_figure, email, region, city, platform, post, likes, shares, comments, date"

LOAD_INSERT_BATCHES = f"""
WITH {TYPED_CTE}
SELECT DISTINCT ON (batch_id, row_no) batch_id, row_no, target, {COLUMNS}
FROM typed WHERE accepted
ORDER BY batch_id, row_no, sent_at, target, row_json
"""

APPEND_ROWS = f"""
WITH {TYPED_CTE}
SELECT batch_id, row_no, sent_at, target, {COLUMNS}
FROM typed WHERE accepted
"""

ROUTE_BY_PLATFORM = """
SELECT lower(pl.platform) || '_dimension' AS table_name,
    (SELECT count(*) FROM platform_profiles p WHERE p.platform = pl.platform)::BIGINT AS rows
FROM platforms pl
UNION ALL
SELECT lower(pl.platform) || '_fact' AS table_name,
    (SELECT count(*) FROM platform_posts f WHERE f.platform = pl.platform)::BIGINT AS rows
FROM platforms pl
"""

"""Reference SQL (DuckDB dialect) for the payload loading jobs, one constant per result."""

# Unicode white space for RE2: the ASCII controls, NEL and every separator.
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
PLATFORM_NAMES = ("Twitter", "LinkedIn", "Facebook", "Instagram", "GitHub")
ATTRIBUTES = ("alias", "bio", "email", "region", "city")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _clean_profile(x: str) -> str:
    unfenced = f"regexp_replace({_strip(x)}, '```json{WS}*|{WS}*```', '', 'g')"
    return f"regexp_replace({unfenced}, '{WS}+', ' ', 'g')"


def _clean_post(x: str) -> str:
    return _strip(f"replace(replace({_strip(x)}, '```json', ''), '```', '')")


def _object(x: str) -> str:
    return f"(CASE WHEN json_valid({x}) AND json_type({x}) = 'OBJECT' THEN {x}::JSON END)"


_VALID = " AND ".join(f"json_exists(doc, '$.{p}.{k}')" for p in PLATFORM_NAMES for k in ATTRIBUTES)

PROFILE_STATUS_CTE = f"""
prof_clean AS (SELECT *, {_clean_profile('raw')} AS cleaned FROM profile_payloads),
prof_doc AS (SELECT *, {_object('cleaned')} AS doc FROM prof_clean),
prof_status AS (
    SELECT *, coalesce(doc IS NOT NULL AND {_VALID}, false) AS valid,
        CASE WHEN raw IS NULL OR cleaned = '' THEN 'empty'
             WHEN doc IS NULL THEN 'not_json'
             WHEN NOT coalesce({_VALID}, false) THEN 'incomplete'
             ELSE 'accepted' END AS status
    FROM prof_doc
),
chosen AS (
    SELECT * FROM prof_status WHERE valid AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY attempt, received_at, payload_id) = 1
)"""

POST_STATUS_CTE = f"""
post_clean AS (SELECT *, {_clean_post('raw')} AS cleaned FROM post_payloads),
post_doc AS (SELECT *, {_object('cleaned')} AS doc FROM post_clean),
post_status AS (
    SELECT *,
        CASE WHEN raw IS NULL OR cleaned = '' THEN 'empty'
             WHEN doc IS NULL THEN 'not_json'
             WHEN coalesce(json_type(doc, '$.post') <> 'VARCHAR', true)
                  OR length({_strip("doc->>'$.post'")}) = 0 THEN 'no_post'
             ELSE 'accepted' END AS status,
        {_strip("doc->>'$.post'")} AS post_text
    FROM post_doc
)"""

PLATFORMS_CTE = "plats AS (SELECT unnest(['Twitter', 'LinkedIn', 'Facebook', 'Instagram', 'GitHub']) AS platform)"


def _attr(platform_col: str, k: str) -> str:
    return f"json_extract_string(c.doc, '$.\"' || {platform_col} || '\".{k}')"


PROFILE_ROWS_CTE = f"""
{PROFILE_STATUS_CTE},
{PLATFORMS_CTE},
profile_rows AS (
    SELECT pe.person_id, pl.platform,
        CASE WHEN c.person_id IS NOT NULL THEN {_attr('pl.platform', 'alias')} ELSE pe.figure || ' on ' || pl.platform END AS alias,
        CASE WHEN c.person_id IS NOT NULL THEN {_attr('pl.platform', 'bio')}
             ELSE 'Fictional bio for ' || pe.figure || ', an expert in ' || pe.field || '.' END AS bio,
        pe.figure AS original_figure,
        CASE WHEN c.person_id IS NOT NULL THEN {_attr('pl.platform', 'email')}
             ELSE replace(lower(pe.figure), ' ', '.') || '@' || lower(pl.platform) || '.com' END AS email,
        CASE WHEN c.person_id IS NOT NULL THEN {_attr('pl.platform', 'region')} ELSE 'Unknown Region' END AS region,
        CASE WHEN c.person_id IS NOT NULL THEN {_attr('pl.platform', 'city')} ELSE 'Unknown City' END AS city
    FROM people pe CROSS JOIN plats pl LEFT JOIN chosen c ON c.person_id = pe.person_id
)"""

CLEAN_PAYLOADS = f"""
SELECT 'profile' AS source, payload_id, {_clean_profile('raw')} AS cleaned FROM profile_payloads
UNION ALL
SELECT 'post' AS source, payload_id, {_clean_post('raw')} AS cleaned FROM post_payloads
"""

VALIDATE_PROFILES = f"""
WITH {PROFILE_STATUS_CTE}
SELECT payload_id, valid FROM prof_status
"""

FIRST_VALID_ATTEMPT = f"""
WITH {PROFILE_STATUS_CTE}
SELECT person_id, figure, payload_id, attempt FROM chosen
"""

FALLBACK_PROFILES = f"""
WITH {PROFILE_STATUS_CTE}, {PLATFORMS_CTE}
SELECT pe.person_id, pl.platform, pe.figure || ' on ' || pl.platform AS alias,
    'Fictional bio for ' || pe.figure || ', an expert in ' || pe.field || '.' AS bio,
    pe.figure AS original_figure,
    replace(lower(pe.figure), ' ', '.') || '@' || lower(pl.platform) || '.com' AS email,
    'Unknown Region' AS region, 'Unknown City' AS city
FROM people pe CROSS JOIN plats pl
WHERE pe.person_id NOT IN (SELECT person_id FROM chosen)
"""

UNPIVOT_PROFILES = f"""
WITH {PROFILE_STATUS_CTE}, {PLATFORMS_CTE}
SELECT c.person_id, pl.platform, {_attr('pl.platform', 'alias')} AS alias, {_attr('pl.platform', 'bio')} AS bio,
    pe.figure AS original_figure, {_attr('pl.platform', 'email')} AS email,
    {_attr('pl.platform', 'region')} AS region, {_attr('pl.platform', 'city')} AS city
FROM chosen c JOIN people pe ON pe.person_id = c.person_id CROSS JOIN plats pl
"""

LOAD_PROFILE_PAYLOADS = f"""
WITH {PROFILE_ROWS_CTE}
SELECT * FROM profile_rows
"""

PARSE_POSTS = f"""
WITH {POST_STATUS_CTE}
SELECT payload_id, status = 'accepted' AS accepted, CASE WHEN status = 'accepted' THEN post_text END AS post
FROM post_status
"""

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _iso(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_ISO}') THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) END)"


PARSE_ACTIVITY_TIME = f"""
SELECT payload_id, {_iso('date')} AS date FROM post_payloads
"""

POST_ROWS_CTE = f"""
{PROFILE_ROWS_CTE},
{POST_STATUS_CTE},
post_rows AS (
    SELECT s.payload_id, s.platform, r.alias, s.post_text AS post, s.likes, s.shares, s.comments, {_iso('s.date')} AS date
    FROM post_status s JOIN profile_rows r ON r.person_id = s.person_id AND r.platform = s.platform
    WHERE s.status = 'accepted'
)"""

BUILD_ACTIVITY_ROWS = f"""
WITH {POST_ROWS_CTE}
SELECT * FROM post_rows
"""

LOAD_POST_PAYLOADS = BUILD_ACTIVITY_ROWS

LOAD_COUNTS = f"""
WITH {POST_ROWS_CTE}
SELECT pl.platform,
    (SELECT count(*) FROM profile_rows r WHERE r.platform = pl.platform)::BIGINT AS dimension_rows,
    (SELECT count(*) FROM post_rows p WHERE p.platform = pl.platform)::BIGINT AS fact_rows
FROM plats pl
"""

DERIVE_EMAIL = f"""
WITH {PLATFORMS_CTE}
SELECT pe.person_id, pl.platform, replace(lower(pe.figure), ' ', '.') || '@' || lower(pl.platform) || '.com' AS email
FROM people pe CROSS JOIN plats pl
"""

REJECTED_PAYLOADS_REPORT = f"""
WITH {PROFILE_STATUS_CTE}, {POST_STATUS_CTE}
SELECT 'profile' AS source, status, count(*)::BIGINT AS payloads FROM prof_status GROUP BY status
UNION ALL
SELECT 'post' AS source, status, count(*)::BIGINT AS payloads FROM post_status GROUP BY status
"""

ATTEMPT_OUTCOMES = f"""
WITH {PROFILE_STATUS_CTE}
SELECT pe.person_id,
    (SELECT count(*) FROM profile_payloads p WHERE p.person_id = pe.person_id)::BIGINT AS payload_rows,
    c.attempt AS chosen_attempt,
    CASE WHEN c.attempt IS NOT NULL THEN 'accepted' ELSE 'fallback' END AS outcome
FROM people pe LEFT JOIN chosen c ON c.person_id = pe.person_id
"""

PARSE_PROFILES = f"""
WITH prof_clean AS (SELECT *, {_clean_profile('raw')} AS cleaned FROM profile_payloads),
prof_doc AS (SELECT *, {_object('cleaned')} AS doc FROM prof_clean)
SELECT payload_id, doc IS NOT NULL AS parsed,
    CASE WHEN doc IS NOT NULL THEN {{{", ".join(
        f"'{p}': {{{', '.join(f"'{k}': json_extract_string(doc, '$.{p}.{k}')" for k in ATTRIBUTES)}}}" for p in PLATFORM_NAMES
    )}}} END AS profile
FROM prof_doc
"""

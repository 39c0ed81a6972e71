"""Declared schemas, platform list and field-name maps.

Every base table is read with an explicit schema, so a scan never infers
types and every column keeps the type the loaders and matchers expect.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five source systems, in the order profiles list them.
PLATFORMS: tuple[str, ...] = ("Twitter", "LinkedIn", "Facebook", "Instagram", "GitHub")

# Profile attributes that identify a record; `original_figure` is never one of them.
ATTRS: tuple[str, ...] = ("alias", "bio", "email", "region", "city")

# Common names of the fields of one post inside `activities`.
ACTIVITY_FIELDS: tuple[str, ...] = ("post", "likes", "shares", "comments", "date")

# Each platform's own names for post, likes, shares and comments (date keeps its name).
PLATFORM_FIELD_NAMES: dict[str, tuple[str, str, str, str]] = {
    "Twitter": ("post", "likes", "shares", "comments"),
    "LinkedIn": ("post", "likes", "shares", "comments"),
    "Facebook": ("post", "likes", "shares", "comments"),
    "Instagram": ("caption", "likes", "saves", "comments"),
    "GitHub": ("repository", "stars", "forks", "issues"),
}

# Confidence tiers: (tier, minimum platform count, mean distance strictly below).
CONFIDENCE_TIERS: tuple[tuple[str, int, float], ...] = (
    ("High", 3, 0.2),
    ("Medium", 2, 0.3),
)
LOWEST_TIER = "Low"

# Template profile of a person with no valid response: alias and bio formats
# ({figure}, {platform} and {field} are filled in per row), then region and city.
FALLBACK_ALIAS = "{figure} on {platform}"
FALLBACK_BIO = "Fictional bio for {figure}, an expert in {field}."
FALLBACK_REGION = "Unknown Region"
FALLBACK_CITY = "Unknown City"

MAX_PROFILE_ATTEMPTS = 3

ACTIVITY = T.StructType(
    [
        T.StructField("post", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("figure", T.StringType()),
        T.StructField("field", T.StringType()),
    ]
)

PLATFORM_TABLE = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("post_field", T.StringType()),
        T.StructField("likes_field", T.StringType()),
        T.StructField("shares_field", T.StringType()),
        T.StructField("comments_field", T.StringType()),
        T.StructField("max_post_chars", T.IntegerType()),
    ]
)

PROFILE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("figure", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("raw", T.StringType()),
    ]
)

POST_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("figure", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PLATFORM_PROFILES = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("original_figure", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

PLATFORM_POSTS = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("post", T.StringType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

PROFILE_VECTORS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
    ]
)

INSERT_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("row_json", T.StringType()),
    ]
)

# Typed per-platform tables that loads write: `{platform}_dimension` and `{platform}_fact`.
DIMENSION = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("original_figure", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

FACT = PLATFORM_POSTS

# Struct of one winner inside a master record.
PLATFORM_RECORD = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("rank", T.LongType()),
    ]
)

PROFILE_LOADS = T.StructType(
    [
        T.StructField("load_no", T.IntegerType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        *DIMENSION.fields,
    ]
)

RECORD_OWNERS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("max_distance", T.DoubleType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "people": PEOPLE,
    "platforms": PLATFORM_TABLE,
    "profile_payloads": PROFILE_PAYLOADS,
    "post_payloads": POST_PAYLOADS,
    "platform_profiles": PLATFORM_PROFILES,
    "platform_posts": PLATFORM_POSTS,
    "profile_vectors": PROFILE_VECTORS,
    "insert_batches": INSERT_BATCHES,
    "profile_loads": PROFILE_LOADS,
    "record_owners": RECORD_OWNERS,
    "lookup_requests": LOOKUP_REQUESTS,
}


def dimension_table(platform: str) -> str:
    """Name of a platform's dimension table, e.g. ``twitter_dimension``."""
    return f"{platform.lower()}_dimension"


def fact_table(platform: str) -> str:
    """Name of a platform's fact table, e.g. ``github_fact``."""
    return f"{platform.lower()}_fact"

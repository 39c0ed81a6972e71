"""Loading raw profile and post responses into typed dimension and fact rows.

Every step is a column expression over a table of raw responses, so cleaning,
parsing and validation run inside Spark's generated code with no Python
worker. The only shuffles are the per-person choice of the first valid
profile response (an aggregate that combines map-side) and the join of posts
to their person's alias, which adaptive execution splits when one person
sends a large share of all posts.

Rules:

* Profile text: strip outer white space, drop each fence marker with the
  white space next to it, collapse every white-space run to one space.
* Post text: strip, delete the fence markers, strip again.
* A response parses only when it is exactly one strict JSON object (see
  :mod:`crosswalk.functions.jsontext`).
* A profile is valid when all five platforms are present, each with all five
  attribute keys; values may be JSON null.
* Each person takes the lowest valid attempt from 1 to 3 (then the earliest
  arrival, then the smallest payload id), else a template profile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.functions import jsontext as J
from crosswalk.functions.columns import pin
from crosswalk.functions.text import clean_post_text, clean_profile_text, fill_template, strip_outer
from crosswalk.functions.text import derive_email as email_of
from crosswalk.functions.timeparse import parse_iso_timestamp
from crosswalk.schemas import (
    ATTRS,
    FALLBACK_ALIAS,
    FALLBACK_BIO,
    FALLBACK_CITY,
    FALLBACK_REGION,
    MAX_PROFILE_ATTEMPTS,
    PLATFORMS,
)
from crosswalk.session import checkpoint_dir
from crosswalk.sources.tables import read_table, replace_platform_tables, replace_table

DIMENSION_COLUMNS = ["alias", "bio", "original_figure", "email", "region", "city"]
FACT_COLUMNS = ["platform", "alias", "post", "likes", "shares", "comments", "date"]
PROFILE_ROW_COLUMNS = ["person_id", "platform", "alias", "bio", "original_figure", "email", "region", "city"]
POST_ROW_COLUMNS = ["payload_id", "platform", "alias", "post", "likes", "shares", "comments", "date"]


@dataclass
class Loaded:
    """Rows a load produced and the payloads it rejected (payload_id, reason)."""

    rows: DataFrame
    rejected: DataFrame


# Profiles ---------------------------------------------------------------


def platform_map(doc: Column, platform: str) -> Column:
    """The platform's object as map<string,string>: every key present, JSON null as NULL, other values as text.

    NULL when the platform is missing or does not hold an object. One lookup
    per platform gives both key presence and values, which keeps the
    generated code small.
    """
    return F.try_variant_get(doc, J.path_of(platform), "map<string,string>")


def _attr(doc: Column, platform: str, key: str) -> Column:
    return F.try_element_at(platform_map(doc, platform), F.lit(key))


def _pinned_profiles(payloads: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Payloads with ``cleaned``, ``_doc`` and one ``_m_<platform>`` map per platform, each computed once."""
    df = pin(payloads, cleaned=clean_profile_text(F.col("raw")))
    df = pin(df, _doc=J.strict_object(F.col("cleaned")))
    return pin(df, **{f"_m_{p}": platform_map(F.col("_doc"), p) for p in platforms})


def profile_status(payloads: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Adds ``cleaned``, ``parsed``, ``valid`` and ``status`` (empty, not_json, incomplete, accepted)."""
    df = _pinned_profiles(payloads, platforms)
    required = F.array(*[F.lit(k) for k in ATTRS])
    valid = F.col("_doc").isNotNull()
    for p in platforms:
        valid = valid & (F.size(F.array_except(required, F.map_keys(F.col(f"_m_{p}")))) == 0)
    valid = F.coalesce(valid, F.lit(False))
    parsed = F.col("_doc").isNotNull()
    status = (
        F.when(F.col("raw").isNull() | (F.col("cleaned") == ""), F.lit("empty"))
        .when(~parsed, F.lit("not_json"))
        .when(~valid, F.lit("incomplete"))
        .otherwise(F.lit("accepted"))
    )
    out = df.withColumn("parsed", parsed).withColumn("valid", valid).withColumn("status", status)
    return out.drop("_doc", *[f"_m_{p}" for p in platforms])


def parse_profiles(payloads: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """payload_id, whether the cleaned text is one strict JSON object, and the profile it holds.

    ``profile`` has a struct per platform with the five attributes as text
    (JSON null as NULL); a platform or key that is absent gives NULL too, so
    use ``validate_profiles`` to tell the two apart.
    """
    df = _pinned_profiles(payloads, platforms)
    profile = F.struct(
        *[F.struct(*[F.try_element_at(F.col(f"_m_{p}"), F.lit(k)).alias(k) for k in ATTRS]).alias(p) for p in platforms]
    )
    return df.select(
        "payload_id",
        F.col("_doc").isNotNull().alias("parsed"),
        F.when(F.col("_doc").isNotNull(), profile).alias("profile"),
    )


def validate_profiles(payloads: DataFrame) -> DataFrame:
    """payload_id and whether the response is a complete profile."""
    return profile_status(payloads).select("payload_id", "valid")


def first_valid_attempt(payloads: DataFrame, max_attempts: int = MAX_PROFILE_ATTEMPTS) -> DataFrame:
    """Per person, the valid response with the lowest attempt (then earliest arrival, then smallest id).

    A minimum over a struct is an ordinary aggregate, so each partition keeps
    one row per person before the shuffle.
    """
    ok = profile_status(payloads).where(
        F.col("valid") & F.col("attempt").between(1, max_attempts)
    )
    best = ok.groupBy("person_id").agg(
        F.min(F.struct("attempt", "received_at", "payload_id", "figure", "cleaned")).alias("w")
    )
    return best.select("person_id", "w.figure", "w.payload_id", "w.attempt", "w.cleaned")


def _unpivot(doc: Column, platforms=PLATFORMS) -> Column:
    """One struct per platform with its five attributes as text."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("platform"),
                    *[_attr(doc, p, k).alias(k) for k in ATTRS],
                )
                for p in platforms
            ]
        )
    )


def unpivot_profiles(people: DataFrame, payloads: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """One dimension row per platform for each person's chosen response."""
    chosen = first_valid_attempt(payloads).select("person_id", J.strict_object(F.col("cleaned")).alias("doc"))
    names = people.select("person_id", F.col("figure").alias("original_figure"))
    rows = chosen.join(names, "person_id").select("person_id", "original_figure", _unpivot(F.col("doc"), platforms))
    return rows.select(*PROFILE_ROW_COLUMNS)


def fallback_values(figure: Column, field: Column, platform: Column) -> list[Column]:
    """alias, bio, email, region and city of a template profile."""
    return [
        fill_template(FALLBACK_ALIAS, figure=figure, platform=platform).alias("alias"),
        fill_template(FALLBACK_BIO, figure=figure, field=field).alias("bio"),
        email_of(figure, platform).alias("email"),
        F.lit(FALLBACK_REGION).alias("region"),
        F.lit(FALLBACK_CITY).alias("city"),
    ]


def _platform_array(platforms=PLATFORMS) -> Column:
    return F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform")


def fallback_profiles(people: DataFrame, payloads: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """A template profile on every platform for each person without a valid response."""
    chosen = first_valid_attempt(payloads).select("person_id")
    missing = people.join(chosen, "person_id", "left_anti").select("person_id", "figure", "field", _platform_array(platforms))
    vals = fallback_values(F.col("figure"), F.col("field"), F.col("platform"))
    return missing.select("person_id", "platform", *vals, F.col("figure").alias("original_figure")).select(*PROFILE_ROW_COLUMNS)


def _rows_from(joined: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Five rows per person from people columns and ``doc`` (the chosen response, NULL for the template)."""
    joined = pin(joined, **{f"_m_{p}": platform_map(F.col("doc"), p) for p in platforms})
    per_platform = [
        F.struct(
            F.lit(p).alias("platform"),
            *[
                F.when(F.col("doc").isNotNull(), F.try_element_at(F.col(f"_m_{p}"), F.lit(k))).otherwise(fb).alias(k)
                for k, fb in zip(ATTRS, fallback_values(F.col("figure"), F.col("field"), F.lit(p)))
            ],
        )
        for p in platforms
    ]
    rows = joined.select("person_id", F.col("figure").alias("original_figure"), F.inline(F.array(*per_platform)))
    return rows.select(*PROFILE_ROW_COLUMNS)


def profile_rows(people: DataFrame, payloads: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """One dimension row per person and platform: the chosen response, else the template.

    Written as one left join of people to the chosen responses, so each
    person is visited once whichever branch applies.
    """
    chosen = first_valid_attempt(payloads).select("person_id", J.strict_object(F.col("cleaned")).alias("doc"))
    return _rows_from(people.join(chosen, "person_id", "left"), platforms)


def rows_for_choices(people: DataFrame, chosen: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Dimension rows of the persons in ``chosen`` (person_id, cleaned text or NULL for the template)."""
    docs = chosen.select("person_id", J.strict_object(F.col("cleaned")).alias("doc"))
    return _rows_from(people.join(docs, "person_id"), platforms)


def rejected_profiles(payloads: DataFrame) -> DataFrame:
    return profile_status(payloads).where(F.col("status") != "accepted").select(
        "payload_id", F.col("status").alias("reason")
    )


def load_profile_payloads(people: DataFrame, payloads: DataFrame, platforms=PLATFORMS) -> Loaded:
    return Loaded(profile_rows(people, payloads, platforms), rejected_profiles(payloads))


# Posts ------------------------------------------------------------------


def post_status(payloads: DataFrame) -> DataFrame:
    """Adds ``cleaned``, ``post`` (stripped text when accepted), ``accepted`` and ``status``."""
    df = pin(payloads, cleaned=clean_post_text(F.col("raw")))
    df = pin(df, _doc=J.strict_object(F.col("cleaned")))
    df = pin(df, _ty=J.value_type(F.col("_doc"), "$.post"), _text=strip_outer(J.as_text(F.col("_doc"), "$.post")))
    is_text = F.coalesce(F.col("_ty") == "STRING", F.lit(False))
    has_post = is_text & F.coalesce(F.length("_text") > 0, F.lit(False))
    status = (
        F.when(F.col("raw").isNull() | (F.col("cleaned") == ""), F.lit("empty"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(~has_post, F.lit("no_post"))
        .otherwise(F.lit("accepted"))
    )
    return (
        df.withColumn("status", status)
        .withColumn("accepted", F.col("status") == "accepted")
        .withColumn("post", F.when(F.col("accepted"), F.col("_text")))
        .drop("_doc", "_ty", "_text")
    )


def parse_posts(payloads: DataFrame) -> DataFrame:
    """payload_id, accepted and the stripped post text of each raw post response."""
    return post_status(payloads).select("payload_id", "accepted", "post")


def parse_activity_time(payloads: DataFrame) -> DataFrame:
    """payload_id and its date text read as a zone-less timestamp, NULL when not a valid time."""
    return payloads.select("payload_id", parse_iso_timestamp(F.col("date")).alias("date"))


def build_activity_rows(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accepted posts with the platform and the person's alias on it; posts of persons without a profile drop out.

    ``profiles`` has one row per (person_id, platform), so the join never
    multiplies posts. A person holding a large share of all posts is one hot
    key on the post side; adaptive execution splits that partition.
    """
    accepted = post_status(posts).where(F.col("accepted")).select(
        "payload_id", "person_id", "platform", "post", "likes", "shares", "comments",
        parse_iso_timestamp(F.col("date")).alias("date"),
    )
    aliases = profiles.select("person_id", "platform", "alias")
    return accepted.join(aliases, ["person_id", "platform"]).select(*POST_ROW_COLUMNS)


def rejected_posts(posts: DataFrame) -> DataFrame:
    return post_status(posts).where(~F.col("accepted")).select("payload_id", F.col("status").alias("reason"))


def load_post_payloads(people: DataFrame, profile_payloads: DataFrame, post_payloads: DataFrame) -> Loaded:
    profiles = profile_rows(people, profile_payloads)
    return Loaded(build_activity_rows(post_payloads, profiles), rejected_posts(post_payloads))


# Reports ----------------------------------------------------------------


def clean_payloads(profile_payloads: DataFrame, post_payloads: DataFrame) -> DataFrame:
    """Cleaned text of every profile and post response."""
    prof = profile_payloads.select(F.lit("profile").alias("source"), "payload_id", clean_profile_text(F.col("raw")).alias("cleaned"))
    post = post_payloads.select(F.lit("post").alias("source"), "payload_id", clean_post_text(F.col("raw")).alias("cleaned"))
    return prof.unionByName(post)


def rejected_payloads_report(profile_payloads: DataFrame, post_payloads: DataFrame) -> DataFrame:
    """Number of responses per source and acceptance status."""
    prof = profile_status(profile_payloads).select(F.lit("profile").alias("source"), "status")
    post = post_status(post_payloads).select(F.lit("post").alias("source"), "status")
    return prof.unionByName(post).groupBy("source", "status").agg(F.count(F.lit(1)).alias("payloads"))


def attempt_outcomes(people: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per person: responses received, the attempt used (if any) and whether the template was used."""
    counts = payloads.groupBy("person_id").agg(F.count(F.lit(1)).alias("payload_rows"))
    chosen = first_valid_attempt(payloads).select("person_id", F.col("attempt").alias("chosen_attempt"))
    out = people.select("person_id").join(counts, "person_id", "left").join(chosen, "person_id", "left")
    return out.select(
        "person_id",
        F.coalesce(F.col("payload_rows"), F.lit(0)).cast("bigint").alias("payload_rows"),
        "chosen_attempt",
        F.when(F.col("chosen_attempt").isNotNull(), F.lit("accepted")).otherwise(F.lit("fallback")).alias("outcome"),
    )


def derive_email(people: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """The template e-mail address of every person on every platform."""
    rows = people.select("person_id", "figure", _platform_array(platforms))
    return rows.select("person_id", "platform", email_of(F.col("figure"), F.col("platform")).alias("email"))


def load_counts(profiles: DataFrame, posts: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Dimension and fact rows per platform, zero where a platform has none."""
    plats = profiles.sparkSession.createDataFrame([(p,) for p in platforms], "platform string")
    dim = profiles.groupBy("platform").agg(F.count(F.lit(1)).alias("dimension_rows"))
    fact = posts.groupBy("platform").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = plats.join(dim, "platform", "left").join(fact, "platform", "left")
    return out.select(
        "platform",
        F.coalesce("dimension_rows", F.lit(0)).cast("bigint").alias("dimension_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the rows once to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Jobs over the input folder ---------------------------------------------


def _inputs(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    J.enable_duplicate_keys(spark)
    return [read_table(spark, base_dir, n) for n in names]


def run_load_profile_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the five dimension tables and the profile rejects table; return the loaded rows."""
    people, payloads = _inputs(spark, base_dir, "people", "profile_payloads")
    loaded = load_profile_payloads(people, payloads)
    rows = materialize(loaded.rows)
    replace_platform_tables(rows, "dimension", PLATFORMS)
    replace_table(loaded.rejected, "rejected_profile_payloads")
    return rows


def run_load_post_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the five fact tables and the post rejects table; return the loaded rows."""
    people, prof, posts = _inputs(spark, base_dir, "people", "profile_payloads", "post_payloads")
    loaded = load_post_payloads(people, prof, posts)
    rows = materialize(loaded.rows)
    replace_platform_tables(rows, "fact", PLATFORMS)
    replace_table(loaded.rejected, "rejected_post_payloads")
    return rows


def run_clean_payloads(spark, base_dir):
    prof, posts = _inputs(spark, base_dir, "profile_payloads", "post_payloads")
    return clean_payloads(prof, posts)


def run_parse_profiles(spark, base_dir):
    (prof,) = _inputs(spark, base_dir, "profile_payloads")
    return parse_profiles(prof)


def run_validate_profiles(spark, base_dir):
    (prof,) = _inputs(spark, base_dir, "profile_payloads")
    return validate_profiles(prof)


def run_first_valid_attempt(spark, base_dir):
    (prof,) = _inputs(spark, base_dir, "profile_payloads")
    return first_valid_attempt(prof).drop("cleaned")


def run_fallback_profiles(spark, base_dir):
    people, prof = _inputs(spark, base_dir, "people", "profile_payloads")
    return fallback_profiles(people, prof)


def run_unpivot_profiles(spark, base_dir):
    people, prof = _inputs(spark, base_dir, "people", "profile_payloads")
    return unpivot_profiles(people, prof)


def run_parse_posts(spark, base_dir):
    (posts,) = _inputs(spark, base_dir, "post_payloads")
    return parse_posts(posts)


def run_build_activity_rows(spark, base_dir):
    people, prof, posts = _inputs(spark, base_dir, "people", "profile_payloads", "post_payloads")
    return build_activity_rows(posts, profile_rows(people, prof))


def run_parse_activity_time(spark, base_dir):
    (posts,) = _inputs(spark, base_dir, "post_payloads")
    return parse_activity_time(posts)


def run_load_counts(spark, base_dir):
    people, prof, posts = _inputs(spark, base_dir, "people", "profile_payloads", "post_payloads")
    profiles = profile_rows(people, prof)
    return load_counts(profiles, build_activity_rows(posts, profiles))


def run_derive_email(spark, base_dir):
    (people,) = _inputs(spark, base_dir, "people")
    return derive_email(people)


def run_rejected_payloads_report(spark, base_dir):
    prof, posts = _inputs(spark, base_dir, "profile_payloads", "post_payloads")
    return rejected_payloads_report(prof, posts)


def run_attempt_outcomes(spark, base_dir):
    people, prof = _inputs(spark, base_dir, "people", "profile_payloads")
    return attempt_outcomes(people, prof)

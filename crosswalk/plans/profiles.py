"""Profile assembly: each profile with its posts, per platform and across platforms, and the text to embed.

Inputs are one long ``platform_profiles`` table and one long ``platform_posts``
table, both carrying ``platform``, so one plan serves every platform. A post
belongs to a profile row when platform and alias are exactly equal.

The profile-to-post link is an inner equi-join plus an anti-join for profiles
without posts, instead of one left outer join: adaptive execution can split a
hot alias (one account may hold a tenth of all posts) on the post side of an
inner join, but never on the non-preserved side of an outer join. The
anti-join reads only the distinct post keys, which collapse map-side.

That holds where the flat pairs are the result. A nested view puts all posts of a
profile in one array, so one task has to gather them, and Spark leaves the join
before it unsplit too. Use the flat pairs, or the sums in
:mod:`crosswalk.plans.embedding`, where an account may grow beyond one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.schemas import ACTIVITY, ACTIVITY_FIELDS, ATTRS
from crosswalk.sources.tables import read_table

PROFILE_KEY = ["platform", *ATTRS]
POST_COLUMNS = ["post", "likes", "shares", "comments", "date"]


def join_profile_activity(profiles: DataFrame, posts: DataFrame, with_posts: DataFrame | None = None) -> DataFrame:
    """Every (profile row, post) pair on equal platform and alias, plus each post-less profile row with NULL post columns.

    ``with_posts`` has the platform and alias of all accounts with posts, where the caller knows them already.
    """
    prof = profiles.select(*PROFILE_KEY)
    p = posts.select("platform", "alias", *POST_COLUMNS)
    matched = prof.join(p, ["platform", "alias"], "inner")
    post_keys = with_posts if with_posts is not None else posts.select("platform", "alias").distinct()
    unmatched = prof.join(post_keys, ["platform", "alias"], "left_anti").select(
        *PROFILE_KEY, *[F.lit(None).cast(ACTIVITY[c].dataType).alias(c) for c in POST_COLUMNS]
    )
    return matched.select(*PROFILE_KEY, *POST_COLUMNS).unionByName(unmatched)


def activity_struct(names=ACTIVITY_FIELDS) -> Column:
    """A post as a struct; ``names`` renames post, likes, shares, comments and date in that order.

    Nested arrays are sorted by these fields in this order, NULLs first, so
    their order never depends on partitioning.
    """
    return F.struct(*[F.col(src).alias(dst) for src, dst in zip(POST_COLUMNS, names)])


def nest_activities(profiles: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per distinct profile tuple with all of its posts (one all-NULL struct when it has none)."""
    pairs = join_profile_activity(profiles, posts)
    return pairs.groupBy(*PROFILE_KEY).agg(F.array_sort(F.collect_list(activity_struct())).alias("activities"))


def unnest_activities(nested: DataFrame) -> DataFrame:
    """One flat row per struct of each nested profile; the inverse of :func:`nest_activities`.

    A profile without posts comes back as one row with NULL post columns, so
    unnesting the nested view gives back the profile-post join as a multiset.
    """
    return nested.select(*PROFILE_KEY, F.inline("activities"))


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the five per-platform nested views and the unified view as temporary views, for SQL users.

    Names follow the tables: ``{platform}_user_view`` and
    ``all_platforms_user_view``. Returns the registered names.
    """
    names = []
    for p, view in platform_user_views(spark, base_dir).items():
        name = f"{p.lower()}_user_view"
        view.createOrReplaceTempView(name)
        names.append(name)
    unified_profiles(*_inputs(spark, base_dir)).createOrReplaceTempView("all_platforms_user_view")
    names.append("all_platforms_user_view")
    return names


def platform_field_names(platforms: DataFrame) -> dict[str, tuple[str, str, str, str, str]]:
    """Each platform's own names for post, likes, shares, comments and date, from the five-row platforms table."""
    rows = platforms.select("platform", "post_field", "likes_field", "shares_field", "comments_field").collect()
    return {r["platform"]: (r["post_field"], r["likes_field"], r["shares_field"], r["comments_field"], "date") for r in rows}


def platform_user_view(profiles: DataFrame, posts: DataFrame, platform: str, names) -> DataFrame:
    """Nested view of one platform, its activity fields named as that platform names them."""
    prof = profiles.where(F.col("platform") == platform)
    p = posts.where(F.col("platform") == platform)
    pairs = join_profile_activity(prof, p)
    return pairs.groupBy(*ATTRS).agg(F.array_sort(F.collect_list(activity_struct(names))).alias("activities"))


def union_platforms(profiles: DataFrame, posts: DataFrame, platforms: list[str]) -> DataFrame:
    """The nested views of the given platforms in one table, with common activity field names.

    Field names differ between platforms but not their order, so all are joined and nested together.
    """
    return nest_activities(profiles.where(F.col("platform").isin(platforms)), posts)


def post_text(activities: Column) -> Column:
    """Non-NULL post texts joined by one space in code-point order; NULL when there is none."""
    texts = F.filter(F.transform(activities, lambda a: a["post"]), lambda t: t.isNotNull())
    return F.when(F.size(texts) > 0, F.array_join(F.array_sort(texts), " "))


def content(platform: Column, attrs: list[Column], text: Column, skip_nulls: bool = False) -> Column:
    """platform, the five attributes and the post text joined by single spaces.

    By default any NULL part makes the whole text NULL; with ``skip_nulls``
    NULL parts are left out with their separator.
    """
    parts = [platform, *attrs, text]
    if skip_nulls:
        return F.concat_ws(" ", *parts)
    spaced = [parts[0]]
    for p in parts[1:]:
        spaced += [F.lit(" "), p]
    return F.concat(*spaced)


def join_post_text(nested: DataFrame) -> DataFrame:
    return nested.select(*PROFILE_KEY, post_text(F.col("activities")).alias("post_text"))


def profile_content(nested: DataFrame) -> DataFrame:
    return nested.select(
        *PROFILE_KEY,
        content(F.col("platform"), [F.col(c) for c in ATTRS], post_text(F.col("activities"))).alias("content"),
    )


def unified_profiles(profiles: DataFrame, posts: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """One row per distinct profile tuple across platforms, with its posts and the text to embed."""
    nested = nest_activities(profiles, posts)
    text = content(F.col("platform"), [F.col(c) for c in ATTRS], post_text(F.col("activities")), skip_nulls)
    return nested.withColumn("content", text)


def duplicate_alias_profiles(profiles: DataFrame) -> DataFrame:
    """Aliases held by two or more distinct attribute tuples on one platform."""
    out = profiles.groupBy("platform", "alias").agg(
        F.count_distinct(F.struct("bio", "email", "region", "city")).alias("tuples"),
        F.count_distinct("original_figure").alias("figures"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where(F.col("tuples") >= 2)


def orphan_posts(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Posts whose platform and alias match no profile, counted per alias with the latest date."""
    keys = profiles.select("platform", "alias").distinct()
    orphans = posts.join(keys, ["platform", "alias"], "left_anti")
    return orphans.groupBy("platform", "alias").agg(
        F.count(F.lit(1)).alias("posts"), F.max("date").alias("last_date")
    )


# Jobs over the input folder ---------------------------------------------


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "platform_profiles"), read_table(spark, base_dir, "platform_posts")


def run_join_profile_activity(spark, base_dir):
    return join_profile_activity(*_inputs(spark, base_dir))


def run_nest_activities(spark, base_dir):
    return nest_activities(*_inputs(spark, base_dir))


def run_platform_user_views(spark: SparkSession, base_dir: str, platform: str = "GitHub") -> DataFrame:
    """The nested view of one platform (GitHub by default) in that platform's own field names."""
    profiles, posts = _inputs(spark, base_dir)
    names = platform_field_names(read_table(spark, base_dir, "platforms"))
    return platform_user_view(profiles, posts, platform, names[platform])


def platform_user_views(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All five nested views, keyed by platform."""
    profiles, posts = _inputs(spark, base_dir)
    names = platform_field_names(read_table(spark, base_dir, "platforms"))
    return {p: platform_user_view(profiles, posts, p, n) for p, n in names.items()}


def run_union_platforms(spark, base_dir):
    profiles, posts = _inputs(spark, base_dir)
    names = platform_field_names(read_table(spark, base_dir, "platforms"))
    return union_platforms(profiles, posts, list(names))


def run_join_post_text(spark, base_dir):
    return join_post_text(nest_activities(*_inputs(spark, base_dir)))


def run_profile_content(spark, base_dir):
    return profile_content(nest_activities(*_inputs(spark, base_dir)))


def run_unified_profiles(spark, base_dir):
    return unified_profiles(*_inputs(spark, base_dir))


def run_unified_profiles_skip_nulls(spark, base_dir):
    return unified_profiles(*_inputs(spark, base_dir), skip_nulls=True)


def run_duplicate_alias_profiles(spark, base_dir):
    return duplicate_alias_profiles(read_table(spark, base_dir, "platform_profiles"))


def run_orphan_posts(spark, base_dir):
    profiles, posts = _inputs(spark, base_dir)
    return orphan_posts(posts, profiles)


def run_unnest_activities(spark, base_dir):
    return unnest_activities(nest_activities(*_inputs(spark, base_dir)))

"""Profile assembly against its reference SQL on the small input folders; arrays compare as multisets."""

import pytest
from oracle import compare, data_dir, duck

from crosswalk.plans import profiles, profiles_sql

CASES = {
    "unnest_activities": (profiles.run_unnest_activities, profiles_sql.UNNEST_ACTIVITIES),
    "join_profile_activity": (profiles.run_join_profile_activity, profiles_sql.JOIN_PROFILE_ACTIVITY),
    "nest_activities": (profiles.run_nest_activities, profiles_sql.NEST_ACTIVITIES),
    "platform_user_views": (profiles.run_platform_user_views, profiles_sql.PLATFORM_USER_VIEWS),
    "union_platforms": (profiles.run_union_platforms, profiles_sql.UNION_PLATFORMS),
    "join_post_text": (profiles.run_join_post_text, profiles_sql.JOIN_POST_TEXT),
    "profile_content": (profiles.run_profile_content, profiles_sql.PROFILE_CONTENT),
    "unified_profiles": (profiles.run_unified_profiles, profiles_sql.UNIFIED_PROFILES),
    "unified_profiles_skip_nulls": (profiles.run_unified_profiles_skip_nulls, profiles_sql.UNIFIED_PROFILES_SKIP_NULLS),
    "duplicate_alias_profiles": (profiles.run_duplicate_alias_profiles, profiles_sql.DUPLICATE_ALIAS_PROFILES),
    "orphan_posts": (profiles.run_orphan_posts, profiles_sql.ORPHAN_POSTS),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    path = data_dir(folder)
    compare(run(spark, path), duck(path), sql)

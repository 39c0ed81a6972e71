"""Payload loading jobs against their reference SQL on the small input folders."""

import pytest
from oracle import compare, data_dir, duck

from crosswalk.plans import ingest, ingest_sql

CASES = {
    "parse_profiles": (ingest.run_parse_profiles, ingest_sql.PARSE_PROFILES),
    "clean_payloads": (ingest.run_clean_payloads, ingest_sql.CLEAN_PAYLOADS),
    "validate_profiles": (ingest.run_validate_profiles, ingest_sql.VALIDATE_PROFILES),
    "first_valid_attempt": (ingest.run_first_valid_attempt, ingest_sql.FIRST_VALID_ATTEMPT),
    "fallback_profiles": (ingest.run_fallback_profiles, ingest_sql.FALLBACK_PROFILES),
    "unpivot_profiles": (ingest.run_unpivot_profiles, ingest_sql.UNPIVOT_PROFILES),
    "load_profile_payloads": (ingest.run_load_profile_payloads, ingest_sql.LOAD_PROFILE_PAYLOADS),
    "parse_posts": (ingest.run_parse_posts, ingest_sql.PARSE_POSTS),
    "parse_activity_time": (ingest.run_parse_activity_time, ingest_sql.PARSE_ACTIVITY_TIME),
    "build_activity_rows": (ingest.run_build_activity_rows, ingest_sql.BUILD_ACTIVITY_ROWS),
    "load_post_payloads": (ingest.run_load_post_payloads, ingest_sql.LOAD_POST_PAYLOADS),
    "load_counts": (ingest.run_load_counts, ingest_sql.LOAD_COUNTS),
    "derive_email": (ingest.run_derive_email, ingest_sql.DERIVE_EMAIL),
    "rejected_payloads_report": (ingest.run_rejected_payloads_report, ingest_sql.REJECTED_PAYLOADS_REPORT),
    "attempt_outcomes": (ingest.run_attempt_outcomes, ingest_sql.ATTEMPT_OUTCOMES),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    path = data_dir(folder)
    compare(run(spark, path), duck(path), sql)

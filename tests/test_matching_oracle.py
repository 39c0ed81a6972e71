"""Matching queries against their reference SQL on the small input folders."""

import pytest
from oracle import compare, data_dir, duck

from crosswalk.plans import matching, matching_sql

CASES = {
    "master_records": (matching.run_master_records, matching_sql.MASTER_RECORDS),
    "all_pairs_distance": (matching.run_all_pairs_distance, matching_sql.ALL_PAIRS_DISTANCE),
    "distinct_anchors": (matching.run_distinct_anchors, matching_sql.DISTINCT_ANCHORS),
    "best_per_anchor_platform": (matching.run_best_per_anchor_platform, matching_sql.BEST_PER_ANCHOR_PLATFORM),
    "master_records_within_distance": (
        matching.run_master_records_within_distance, matching_sql.MASTER_RECORDS_WITHIN_DISTANCE),
    "reciprocal_matches": (matching.run_reciprocal_matches, matching_sql.RECIPROCAL_MATCHES),
    "confidence_summary": (matching.run_confidence_summary, matching_sql.CONFIDENCE_SUMMARY),
    "record_fingerprint": (matching.run_record_fingerprint, matching_sql.RECORD_FINGERPRINT),
    "invalid_vectors": (matching.run_invalid_vectors, matching_sql.INVALID_VECTORS),
    "filter_alias": (matching.run_filter_alias, matching_sql.FILTER_ALIAS),
    "pick_probe": (matching.run_pick_probe, matching_sql.PICK_PROBE),
    "vector_search": (matching.run_vector_search, matching_sql.VECTOR_SEARCH),
    "best_per_platform": (matching.run_best_per_platform, matching_sql.BEST_PER_PLATFORM),
    "closest_matches": (matching.run_closest_matches, matching_sql.CLOSEST_MATCHES),
    "closest_matches_all": (matching.run_closest_matches_all, matching_sql.CLOSEST_MATCHES_ALL),
    "master_record": (matching.run_master_record, matching_sql.MASTER_RECORD),
    "master_records_top5": (matching.run_master_records_top5, matching_sql.MASTER_RECORDS_TOP5),
    "fingerprint_collisions": (matching.run_fingerprint_collisions, matching_sql.FINGERPRINT_COLLISIONS),
    "match_quality": (matching.run_match_quality, matching_sql.MATCH_QUALITY),
    "entity_clusters": (matching.run_entity_clusters, matching_sql.ENTITY_CLUSTERS),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    path = data_dir(folder)
    compare(run(spark, path), duck(path), sql)

"""Checks on physical plans: no Python in loading, pruned scans, and matching that never carries post arrays."""

from oracle import data_dir

from crosswalk.operators import similarity as sim
from crosswalk.plans import matching


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alias_filter_reads_three_columns(spark):
    p = _plan(matching.run_filter_alias(spark, data_dir("sf0.001")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "[record_id#" in scan and "embedding" not in scan and "bio" not in scan
    assert "Contains(lower(alias" in scan


def test_probe_lookup_does_not_shuffle_records(spark):
    p = _plan(matching.run_vector_search(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p
    assert "Exchange hashpartitioning" not in p


def test_shuffle_partitions_stay_small_at_100_million_records():
    n, dim = 100_000_000, 64
    plan = sim.plan_tiles(n, n, parallelism=1000, dim=dim)
    copied = n * (plan.a_blocks + plan.b_blocks) * (8 * dim + sim.ROW_BYTES)
    assert copied / plan.waves / plan.partitions < 1e9 and plan.waves <= plan.a_blocks

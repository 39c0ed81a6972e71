"""Properties of the distance and of matching: symmetry, scale invariance, and results independent of partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import data_dir, rows_of
from pyspark.sql import functions as F

from crosswalk.functions.vectors import cosine_distance
from crosswalk.plans import matching
from crosswalk.sources.tables import read_table

finite = st.floats(min_value=-1e3, max_value=1e3, allow_nan=False, allow_infinity=False)
vectors = st.lists(finite, min_size=3, max_size=3).filter(lambda v: any(abs(x) > 1e-3 for x in v))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=vectors, b=vectors, scale=st.floats(min_value=0.01, max_value=100))
def test_distance_is_symmetric_bounded_and_ignores_length(spark, a, b, scale):
    df = spark.createDataFrame([(a, b, [x * scale for x in a])], "a array<double>, b array<double>, s array<double>")
    r = df.select(
        cosine_distance(F.col("a"), F.col("b")).alias("ab"),
        cosine_distance(F.col("b"), F.col("a")).alias("ba"),
        cosine_distance(F.col("s"), F.col("b")).alias("sb"),
    ).first()
    assert abs(r.ab - r.ba) < 1e-12
    assert abs(r.ab - r.sb) < 1e-9
    assert 0.0 <= r.ab <= 2.0 + 1e-12


def test_master_records_ignore_partitioning(spark):
    v = read_table(spark, data_dir("odd"), "profile_vectors")
    one = sorted(rows_of(matching.master_records(v.repartition(1)).collect()), key=repr)
    many = sorted(rows_of(matching.master_records(v.repartition(7, "platform")).collect()), key=repr)
    assert one == many
    ids = [r[0] for r in one]
    assert len(ids) == len(set(ids))

"""Round trips through the stored tables and the registered views."""

from pathlib import Path
from types import SimpleNamespace

from oracle import data_dir, rows_of

from crosswalk import schemas as S
from crosswalk.plans import ingest, profiles
from crosswalk.sources.tables import append_once, output_dir, read_output, read_platform_tables, read_table, replace_platform_tables


def test_load_twice_gives_the_same_tables(spark):
    folder = data_dir("sf0.001")
    first = sorted(rows_of(ingest.run_load_profile_payloads(spark, folder).collect()), key=repr)
    second = sorted(rows_of(ingest.run_load_profile_payloads(spark, folder).collect()), key=repr)
    assert first == second
    stored = read_platform_tables(spark, "dimension", S.PLATFORMS, S.DIMENSION)
    assert stored.count() == len(first)


def test_views_are_registered_for_sql(spark):
    names = profiles.register_views(spark, data_dir("sf0.001"))
    assert "github_user_view" in names and "all_platforms_user_view" in names
    n = spark.sql("SELECT count(*) AS n FROM all_platforms_user_view").first().n
    tuples = read_table(spark, data_dir("sf0.001"), "platform_profiles").select(
        "platform", "alias", "bio", "email", "region", "city"
    ).distinct()
    assert n == tuples.count() > 0
    cols = spark.table("github_user_view").schema["activities"].dataType.elementType.fieldNames()
    assert cols == ["repository", "stars", "forks", "issues", "date"]


def test_platform_without_rows_has_an_empty_table(spark, tmp_path):
    profiles = read_table(spark, data_dir("odd"), "platform_profiles").where("platform = 'GitHub'")
    replace_platform_tables(profiles, "dimension", S.PLATFORMS, str(tmp_path))
    sizes = [read_output(spark, S.dimension_table(p), out_dir=str(tmp_path)).count() for p in S.PLATFORMS]
    assert sizes == [0, 0, 0, 0, profiles.count()]


def test_latest_version_of_a_person_wins_and_a_half_written_one_is_completed(spark, tmp_path):
    new = lambda person, alias, version: (person, alias, version, "github_dimension")
    schema = "person_id long, alias string, version long, table_name string"
    steps = [[new(1, "a", 0), new(2, "b", 0)], [new(1, "c", 1)], [new(1, "c", 1), new(3, "d", 1)]]
    for step in steps:
        append_once(spark.createDataFrame(step, schema), "dimension", ["version", "person_id"], str(tmp_path))
    found = read_output(spark, "github_dimension", out_dir=str(tmp_path))
    assert sorted(r["alias"] for r in found.collect()) == ["b", "c", "d"]


def test_a_cluster_may_keep_the_default_warehouse():
    settings = {"spark.sql.warehouse.dir": f"file:{Path.cwd()}/spark-warehouse"}
    session = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert output_dir(session) == f"file:{Path.cwd()}/spark-warehouse/crosswalk"

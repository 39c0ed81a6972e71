"""Matching stored profile vectors: master records, one-probe lookups and their variants.

Records are the rows of ``profile_vectors`` whose vector is valid. Distances
are cosine distances in doubles, read as 0 when rounding makes them negative.
Nearest-record order is always distance rounded to 9 decimals first, then the
query's tie columns, so results do not depend on partitioning.

Bulk matching goes through the tiled kernel of
:mod:`crosswalk.operators.similarity`; one-probe lookups broadcast the probe
as a scalar subquery and scan the records once, keeping the k best per
partition (``TakeOrderedAndProject``), so the records are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosswalk.functions.scoring import confidence_score
from crosswalk.functions.text import alias_matches, master_id
from crosswalk.functions.vectors import cosine_distance, invalid_vector_reason, is_valid_vector, tie_distance
from crosswalk.operators import ivf
from crosswalk.operators import similarity as sim
from crosswalk.operators.components import connected_components
from crosswalk.session import parallelism
from crosswalk.sources.tables import read_table, replace_table

DEFAULT_PATTERN = "%tidewatch%"
LOOKUP_K = 50
MASTER_RECORD_K = 5
RECORD_TIES = ["alias", "record_id"]


def valid_records(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can take part in matching."""
    return vectors.where(is_valid_vector(F.col("embedding")))


def with_master_id(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("master_id", master_id())


def record_fingerprint(vectors: DataFrame) -> DataFrame:
    """record_id and its master id (hex MD5 of the five attributes)."""
    return vectors.select("record_id", master_id().alias("master_id"))


def invalid_vectors(vectors: DataFrame) -> DataFrame:
    """Records left out of matching, with the first reason that applies."""
    return (
        vectors.select("record_id", "platform", "alias", invalid_vector_reason(F.col("embedding")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def distinct_anchors(vectors: DataFrame) -> DataFrame:
    """Distinct (master_id, embedding) pairs among valid records."""
    return with_master_id(valid_records(vectors)).select("master_id", "embedding").distinct()


def _plan(spark: SparkSession, records: DataFrame, every_pair: bool = False) -> sim.TilePlan:
    n, dim = sim.vector_stats(records)
    return sim.plan_tiles(n, n, parallelism(spark), dim or 1, every_pair)


def all_pairs_distance(vectors: DataFrame) -> DataFrame:
    """Distance from every anchor to every valid record (anchors times records rows)."""
    valid = valid_records(vectors)
    plan = _plan(vectors.sparkSession, valid, every_pair=True)
    anchors = distinct_anchors(vectors).withColumnRenamed("master_id", "query_id")
    pairs = sim.all_distances(anchors, valid.select("record_id", "platform", "embedding"), ["query_id"], ["record_id"], plan)
    return pairs.select("query_id", "record_id", "platform", "distance")


def best_per_anchor(vectors: DataFrame, id_col: str = "record_id", ties: list[str] = RECORD_TIES) -> DataFrame:
    """Winner per master_id and platform: nearest to any of the id's vectors.

    Ties go by distance rounded to 9 decimals, then ``ties`` (NULLs first).
    Returns master_id, platform, the tie columns, ``id_col`` and distance.
    """
    valid = valid_records(vectors)
    plan = _plan(vectors.sparkSession, valid)
    anchors = with_master_id(valid).select("master_id", "embedding").distinct()
    rec_cols = list(dict.fromkeys([id_col, *ties]))
    pairs = sim.nearest_per_platform(
        anchors, valid.select("platform", *rec_cols, "embedding"), ["master_id"], rec_cols, list(ties), plan
    )
    return sim.reduce_nearest(pairs, ["master_id"], list(ties), [id_col])


def nearest_between(
    anchors: DataFrame, records: DataFrame, anchor_cols: list[str] | None = None, id_col: str = "record_id", ties: list[str] = RECORD_TIES
) -> DataFrame:
    """Winner per anchor and platform among ``records`` only; tiles are not yet reduced.

    ``anchors`` has ``anchor_cols`` (master_id by default) and embedding. Returns the columns
    :func:`crosswalk.operators.similarity.reduce_nearest` takes.
    """
    (n_anchors, _), (n_records, dim) = sim.vector_stats(anchors), sim.vector_stats(records)
    plan = sim.plan_tiles(n_anchors, n_records, parallelism(records.sparkSession), dim or 1)
    return sim.nearest_per_platform(anchors, records, anchor_cols or ["master_id"], list(dict.fromkeys([id_col, *ties])), list(ties), plan)


def best_per_anchor_platform(vectors: DataFrame) -> DataFrame:
    """Flat winners: master_id, platform, record_id, alias, distance."""
    return best_per_anchor(vectors).select("master_id", "platform", "record_id", "alias", "distance")


def _score(df: DataFrame) -> DataFrame:
    return df.withColumn("confidence_score", confidence_score(F.col("platform_count"), F.col("avg_match_distance")))


def platform_record(distance: Column | None = None) -> Column:
    """One winner inside a master record; rank is always 1 since only winners are kept."""
    return F.struct(
        "platform", "alias", "bio", "email", "region", "city",
        (distance if distance is not None else F.col("distance")).alias("distance"),
        F.lit(1).cast("bigint").alias("rank"),
    )


def assemble_master_records(winners: DataFrame, group_col: str, out_col: str) -> DataFrame:
    """Group winners (one per key and platform, with payload columns) into scored master records."""
    grouped = winners.groupBy(group_col).agg(
        F.array_sort(F.collect_list(platform_record())).alias("platform_records"),
        F.count(F.lit(1)).alias("platform_count"),
        F.min("distance").alias("best_match_distance"),
        F.avg("distance").alias("avg_match_distance"),
    )
    return _score(grouped.withColumnRenamed(group_col, out_col))


def master_records(vectors: DataFrame, id_col: str = "record_id", ties: list[str] = RECORD_TIES) -> DataFrame:
    """A scored master record for every master id over all valid records, with no distance cut-off.

    Matching carries only ids and vectors; the attributes of the winners are
    joined back afterwards, so the quadratic stage never moves them.
    """
    valid = valid_records(vectors)
    winners = best_per_anchor(vectors, id_col, ties).select("master_id", "platform", id_col, "distance")
    payload = valid.select(id_col, "alias", "bio", "email", "region", "city")
    full = winners.join(payload, id_col)
    return assemble_master_records(full, "master_id", "master_id")


def master_records_within_distance(vectors: DataFrame, max_distance: float = 0.3) -> DataFrame:
    """Master records counting only winners at most ``max_distance`` away."""
    w = best_per_anchor(vectors)
    kept = F.col("distance") <= F.lit(max_distance)
    out = w.groupBy("master_id").agg(
        F.count(F.when(kept, True)).cast("bigint").alias("platform_count"),
        F.min(F.when(kept, F.col("distance"))).alias("best_match_distance"),
        F.avg(F.when(kept, F.col("distance"))).alias("avg_match_distance"),
    )
    return _score(out)


def score_winners(winners: DataFrame, key: str) -> DataFrame:
    """Platform count, distances and confidence tier of each key's winners (one per platform)."""
    grouped = winners.groupBy(key).agg(
        F.count(F.lit(1)).alias("platform_count"),
        F.min("distance").alias("best_match_distance"),
        F.avg("distance").alias("avg_match_distance"),
    )
    return _score(grouped)


def confidence_summary(scored: DataFrame) -> DataFrame:
    """Number of master records per confidence tier and platform count."""
    return scored.groupBy("confidence_score", "platform_count").agg(F.count(F.lit(1)).alias("master_records"))


# One-probe lookups -------------------------------------------------------


def filter_alias(vectors: DataFrame, pattern: str = "%lab%") -> DataFrame:
    """Records whose lower-cased alias matches the LIKE pattern, valid vector or not."""
    return vectors.where(alias_matches(F.col("alias"), pattern)).select("record_id", "platform", "alias")


PROBE_ORDER = ["platform", "alias", "record_id"]


def pick_probe(vectors: DataFrame, pattern: str = DEFAULT_PATTERN, order: list[str] = PROBE_ORDER) -> DataFrame:
    """The matching valid record first in ``order`` (NULLs first); zero or one row."""
    cands = valid_records(vectors).where(alias_matches(F.col("alias"), pattern))
    return cands.orderBy(*order).limit(1)


def _probe_distances(vectors: DataFrame, pattern: str, order: list[str] = PROBE_ORDER) -> tuple[DataFrame, Column]:
    """Valid records with their distance to the probe; the probe travels as a scalar subquery."""
    probe = pick_probe(vectors, pattern, order)
    probe_struct = probe.select(F.struct("alias", "embedding").alias("p")).scalar()
    scored = (
        valid_records(vectors)
        .withColumn("probe", probe_struct)
        .where(F.col("probe").isNotNull())
        .withColumn("distance", cosine_distance(F.col("probe.embedding"), F.col("embedding")))
        .withColumn("tie", tie_distance(F.col("distance")))
    )
    return scored, probe_struct


def vector_search(
    vectors: DataFrame, pattern: str = DEFAULT_PATTERN, k: int = LOOKUP_K, order: list[str] = PROBE_ORDER
) -> DataFrame:
    """The k records nearest to the probe, ranked 1 to k by rounded distance, then ``order``.

    The sort with a limit plans as a per-partition top-k, so the records are
    scanned once and never shuffled; only k rows per partition move.
    """
    scored, _ = _probe_distances(vectors, pattern, order)
    top = scored.orderBy("tie", *order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("tie", *order)).cast("bigint"))
    keep = list(dict.fromkeys([*order, "alias", "bio", "email", "region", "city"]))
    return ranked.select(*keep, "distance", "rank", "probe")


def best_per_platform(vectors: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """For the probe, the nearest record on each platform over the whole table."""
    scored, _ = _probe_distances(vectors, pattern)
    best = scored.groupBy("platform").agg(F.min(F.struct("tie", "alias", "record_id", "distance")).alias("w"))
    return best.select("platform", "w.record_id", "w.alias", "w.distance")


def _first_per_platform(cands: DataFrame) -> DataFrame:
    best = cands.groupBy("platform").agg(
        F.min(F.struct("rank", "alias", "bio", "email", "region", "city", "distance", "probe")).alias("w")
    )
    return best.select("platform", "w.*").drop("rank")


def closest_matches(vectors: DataFrame, pattern: str = DEFAULT_PATTERN, k: int = LOOKUP_K) -> DataFrame:
    """Nearest profile on each platform among the probe's k nearest records, nearest first."""
    winners = _first_per_platform(vector_search(vectors, pattern, k))
    return winners.select(
        F.col("probe.alias").alias("query_user_alias"), "platform", F.col("alias").alias("closest_match_alias"),
        "bio", "email", "region", "city", "distance",
    ).orderBy("distance", "platform")


def master_record(
    vectors: DataFrame, pattern: str = DEFAULT_PATTERN, k: int = MASTER_RECORD_K, order: list[str] = PROBE_ORDER
) -> DataFrame:
    """Exactly one scored master record for the probe, from its k nearest records.

    Without a probe: NULL alias, NULL platform_records, count 0, NULL distances, 'Low'.
    """
    winners = _first_per_platform(vector_search(vectors, pattern, k, order))
    probe_alias = pick_probe(vectors, pattern, order).select("alias").scalar()
    one = winners.agg(
        F.collect_list(platform_record()).alias("recs"),
        F.count(F.lit(1)).alias("platform_count"),
        F.min("distance").alias("best_match_distance"),
        F.avg("distance").alias("avg_match_distance"),
    )
    out = one.select(
        probe_alias.alias("master_alias"),
        F.when(F.size("recs") > 0, F.array_sort("recs")).alias("platform_records"),
        "platform_count", "best_match_distance", "avg_match_distance",
    )
    return _score(out)


# Every record as its own probe -----------------------------------------


def _probes(valid: DataFrame) -> DataFrame:
    return valid.select(F.col("record_id").alias("probe_record_id"), "embedding")


def nearest_k_all(vectors: DataFrame, k: int) -> DataFrame:
    """The k nearest valid records of every valid record, itself included."""
    valid = valid_records(vectors)
    plan = _plan(vectors.sparkSession, valid)
    recs = valid.select("record_id", "platform", "alias", "embedding")
    return sim.nearest_k(_probes(valid), recs, ["probe_record_id"], RECORD_TIES, RECORD_TIES, k, plan)


def _first_candidate_per_platform(cands: DataFrame) -> DataFrame:
    best = cands.groupBy("probe_record_id", "platform").agg(F.min(F.struct("rank", "record_id", "distance")).alias("w"))
    return best.select("probe_record_id", "platform", F.col("w.record_id").alias("match_record_id"), F.col("w.distance").alias("distance"))


def closest_matches_all(vectors: DataFrame, k: int = LOOKUP_K) -> DataFrame:
    """For every probe, the first of its k nearest records on each platform present among them."""
    return _first_candidate_per_platform(nearest_k_all(vectors, k))


def master_records_top5(vectors: DataFrame, k: int = MASTER_RECORD_K) -> DataFrame:
    """Every record scored as its own probe with the k-nearest cut of the single master record."""
    w = _first_candidate_per_platform(nearest_k_all(vectors, k))
    return score_winners(w, "probe_record_id").withColumnRenamed("probe_record_id", "record_id")


def nearest_on_other_platforms(vectors: DataFrame) -> DataFrame:
    """For every valid record a and platform P other than a's: nearest(a, P) with its distance."""
    valid = valid_records(vectors)
    plan = _plan(vectors.sparkSession, valid)
    anchors = valid.select(F.col("record_id").alias("a_id"), F.col("platform").alias("a_platform"), "embedding")
    recs = valid.select("record_id", "platform", "alias", "embedding")
    pairs = sim.nearest_per_platform(anchors, recs, ["a_id", "a_platform"], RECORD_TIES, RECORD_TIES, plan)
    best = sim.reduce_nearest(pairs, ["a_id", "a_platform"], RECORD_TIES, [])
    return best.where(F.col("platform") != F.col("a_platform")).select(
        "a_id", "a_platform", F.col("record_id").alias("b_id"), F.col("platform").alias("b_platform"), "distance"
    )


def reciprocal_matches(vectors: DataFrame) -> DataFrame:
    """Pairs on different platforms that are each other's nearest record on the other's platform."""
    links = nearest_on_other_platforms(vectors)
    back = links.select(
        F.col("a_id").alias("r_b"), F.col("b_id").alias("r_a"), F.col("b_platform").alias("r_a_platform")
    )
    mutual = links.join(
        back,
        (links.b_id == back.r_b) & (links.a_id == back.r_a) & (links.a_platform == back.r_a_platform),
        "left_semi",
    )
    return mutual.where(F.col("a_id") < F.col("b_id")).select(
        F.col("a_id").alias("record_id_a"), F.col("b_id").alias("record_id_b"),
        F.col("a_platform").alias("platform_a"), F.col("b_platform").alias("platform_b"), "distance",
    )


def fingerprint_collisions(vectors: DataFrame) -> DataFrame:
    """Master ids shared by two or more records, with how many platforms, attribute tuples and vectors they merge.

    Distinct tuples are counted as structs, so NULL stays apart from '' and
    equals NULL; vectors count only when valid.
    """
    valid = is_valid_vector(F.col("embedding"))
    return (
        with_master_id(vectors)
        .groupBy("master_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("platform").alias("platforms"),
            F.count_distinct(F.struct("alias", "bio", "email", "region", "city")).alias("tuples"),
            F.count_distinct(F.when(valid, F.col("embedding"))).alias("vectors"),
        )
        .where(F.col("records") >= 2)
    )


def _truth(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """(record_id, original_figure) for each valid record and every loaded profile row with equal attributes.

    Attributes compare NULL-safe; the join still hashes on them, so it is an
    ordinary shuffle join, not a nested loop.
    """
    v = valid_records(vectors).select("record_id", "platform", "alias", "bio", "email", "region", "city")
    p = profiles.select(
        F.col("platform").alias("p_platform"), *[F.col(c).alias(f"p_{c}") for c in ("alias", "bio", "email", "region", "city")],
        "original_figure",
    )
    cond = [v.platform == p.p_platform] + [v[c].eqNullSafe(p[f"p_{c}"]) for c in ("alias", "bio", "email", "region", "city")]
    return v.join(p, cond).select("record_id", "original_figure").distinct()


def match_quality(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of nearest-on-other-platform links whose two records belong to the same true person.

    Truth comes from ``platform_profiles.original_figure``; links where either
    side has no truth are skipped.
    """
    links = nearest_on_other_platforms(vectors)
    truth = _truth(vectors, profiles)
    known = truth.select(F.col("record_id")).distinct()
    judged = links.join(known.withColumnRenamed("record_id", "a_id"), "a_id", "left_semi").join(
        known.withColumnRenamed("record_id", "b_id"), "b_id", "left_semi"
    )
    ta = truth.select(F.col("record_id").alias("a_id"), F.col("original_figure").alias("fig"))
    tb = truth.select(F.col("record_id").alias("b_id"), F.col("original_figure").alias("fig"))
    correct = (
        judged.select("a_id", "b_id").join(ta, "a_id").join(tb, ["b_id", "fig"]).select("a_id", "b_id").distinct()
        .withColumn("ok", F.lit(True))
    )
    scored = judged.join(correct, ["a_id", "b_id"], "left")
    out = scored.groupBy(F.col("a_platform").alias("platform"), F.col("b_platform").alias("match_platform")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.col("ok")).alias("correct"),
    )
    return out.withColumn("precision", F.col("correct") / F.col("pairs"))


def entity_clusters(vectors: DataFrame, max_distance: float = 0.2) -> DataFrame:
    """Every valid record with the smallest record_id of its entity.

    Entities are connected components of the links between a record and its
    nearest record on each other platform, kept when strictly closer than
    ``max_distance``.
    """
    links = nearest_on_other_platforms(vectors).where(F.col("distance") < F.lit(max_distance))
    edges = links.select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))
    nodes = valid_records(vectors).select("record_id")
    comps = connected_components(nodes, edges, "record_id")
    return comps.select("record_id", F.col("component").alias("cluster_id"))


def approximate_best_per_anchor(vectors: DataFrame, probes: int | None = None) -> DataFrame:
    """Winners per master_id and platform from an inverted-file search; every distance returned is exact.

    ``probes`` is the number of cells searched for each vector. More cells find more of the exact winners.
    """
    valid = valid_records(vectors)
    anchors = with_master_id(valid).select("master_id", "embedding").distinct()
    pairs = ivf.nearest_per_platform_ivf(
        anchors, valid.select("record_id", "platform", "alias", "embedding"), ["master_id"], RECORD_TIES, RECORD_TIES,
        parallelism(vectors.sparkSession), probes,
    )
    return sim.reduce_nearest(pairs, ["master_id"], RECORD_TIES, [])


def approximate_master_records(vectors: DataFrame, probes: int | None = None) -> DataFrame:
    """Scored master records from the winners an inverted-file search finds, without platform_records."""
    return score_winners(approximate_best_per_anchor(vectors, probes), "master_id")


def blocking_recall(vectors: DataFrame, probes: int | None = None) -> DataFrame:
    """Per platform, and over all platforms: exact winners, how many the approximate search found, and the share.

    A winner counts as found when the approximate search returns a record at
    the same distance (within 1e-9), so an equally near tie counts too.
    """
    exact = best_per_anchor(vectors).select("master_id", "platform", F.col("distance").alias("exact"))
    approx = approximate_best_per_anchor(vectors, probes).select(
        "master_id", "platform", F.col("distance").alias("approx")
    )
    both = exact.join(approx, ["master_id", "platform"], "left").withColumn(
        "found", F.coalesce(F.abs(F.col("approx") - F.col("exact")) <= F.lit(1e-9), F.lit(False))
    )
    per = both.groupBy("platform").agg(
        F.count(F.lit(1)).alias("exact_winners"), F.count(F.when(F.col("found"), True)).alias("found")
    )
    total = per.agg(F.lit("all").alias("platform"), F.sum("exact_winners").alias("exact_winners"), F.sum("found").alias("found"))
    out = per.unionByName(total)
    return out.withColumn("recall", F.col("found") / F.col("exact_winners"))


# Jobs over the input folder --------------------------------------------


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_vectors")


def run_master_records(spark: SparkSession, base_dir: str, table: str = "all_platforms_master_records") -> DataFrame:
    """Flagship job: store the master records of every fingerprint, replacing the last, and return them."""
    return replace_table(master_records(_vectors(spark, base_dir)), table)


def run_all_pairs_distance(spark, base_dir):
    return all_pairs_distance(_vectors(spark, base_dir))


def run_distinct_anchors(spark, base_dir):
    return distinct_anchors(_vectors(spark, base_dir))


def run_best_per_anchor_platform(spark, base_dir):
    return best_per_anchor_platform(_vectors(spark, base_dir))


def run_master_records_within_distance(spark, base_dir, max_distance: float = 0.3):
    return master_records_within_distance(_vectors(spark, base_dir), max_distance)


def run_confidence_summary(spark, base_dir):
    return confidence_summary(score_winners(best_per_anchor(_vectors(spark, base_dir)), "master_id"))


def run_record_fingerprint(spark, base_dir):
    return record_fingerprint(_vectors(spark, base_dir))


def run_invalid_vectors(spark, base_dir):
    return invalid_vectors(_vectors(spark, base_dir))


def run_filter_alias(spark, base_dir, pattern: str = "%lab%"):
    return filter_alias(_vectors(spark, base_dir), pattern)


def run_pick_probe(spark, base_dir, pattern: str = DEFAULT_PATTERN):
    return pick_probe(_vectors(spark, base_dir), pattern).select("record_id", "platform", "alias")


def run_vector_search(spark, base_dir, pattern: str = DEFAULT_PATTERN, k: int = LOOKUP_K):
    return vector_search(_vectors(spark, base_dir), pattern, k).select("record_id", "platform", "alias", "distance", "rank")


def run_best_per_platform(spark, base_dir, pattern: str = DEFAULT_PATTERN):
    return best_per_platform(_vectors(spark, base_dir), pattern)


def run_closest_matches(spark, base_dir, pattern: str = DEFAULT_PATTERN, k: int = LOOKUP_K):
    return closest_matches(_vectors(spark, base_dir), pattern, k)


def run_master_record(
    spark: SparkSession, base_dir: str, pattern: str = DEFAULT_PATTERN, k: int = MASTER_RECORD_K, table: str = "all_platforms_master_record"
) -> DataFrame:
    """Store the one-row master record of the pattern's probe, replacing the last, and return it."""
    return replace_table(master_record(_vectors(spark, base_dir), pattern, k), table)


def run_closest_matches_all(spark, base_dir, k: int = LOOKUP_K):
    return closest_matches_all(_vectors(spark, base_dir), k)


def run_master_records_top5(spark, base_dir, k: int = MASTER_RECORD_K):
    return master_records_top5(_vectors(spark, base_dir), k)


def run_reciprocal_matches(spark, base_dir):
    return reciprocal_matches(_vectors(spark, base_dir))


def run_fingerprint_collisions(spark, base_dir):
    return fingerprint_collisions(_vectors(spark, base_dir))


def run_match_quality(spark, base_dir):
    return match_quality(_vectors(spark, base_dir), read_table(spark, base_dir, "platform_profiles"))


def run_entity_clusters(spark, base_dir, max_distance: float = 0.2):
    return entity_clusters(_vectors(spark, base_dir), max_distance)


def run_approximate_master_records(spark, base_dir):
    return approximate_master_records(_vectors(spark, base_dir))


def run_blocking_recall(spark, base_dir):
    return blocking_recall(_vectors(spark, base_dir))

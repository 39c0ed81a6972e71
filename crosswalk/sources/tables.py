"""Table access: declared-schema scans of the input folder and replace/append sinks.

Inputs are Parquet files named ``{table}.parquet`` under one folder. Outputs
are Parquet tables, one folder each, under an output folder: the session
setting ``spark.crosswalk.outputDir`` when it is set, else a ``crosswalk``
folder inside ``spark.sql.warehouse.dir``. On a cluster both point at shared
storage, so later jobs and other sessions read the tables back by path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.schemas import DIMENSION, FACT, TABLE_SCHEMAS

OUTPUT_DIR_SETTING = "spark.crosswalk.outputDir"
# Columns that some rows of the per-platform tables carry besides their own: which send, or which version, they come from.
LINEAGE = T.StructType([T.StructField("sent_at", T.TimestampNTZType())])
VERSIONS = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("version", T.LongType())])
# Per-platform tables of one kind are the partitions of one folder, so that one job writes them all.
KINDS = {"dimension": DIMENSION, "fact": FACT}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``{base_dir}/{name}.parquet`` with the table's declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def output_dir(spark: SparkSession) -> str:
    """Folder that holds the tables jobs write. The session's warehouse serves as it is, also where it was left at its default."""
    out = spark.conf.get(OUTPUT_DIR_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/crosswalk"
    return out.rstrip("/")


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder of a stored table; ``{platform}_dimension`` and ``{platform}_fact`` are partitions of their kind's folder."""
    base = (out_dir or output_dir(spark)).rstrip("/")
    kind = name.rpartition("_")[2]
    return f"{base}/{kind}/table_name={name}" if kind in KINDS else f"{base}/{name}"


def replace_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Store the result as table ``name``, replacing any earlier content, and read it back."""
    spark = df.sparkSession
    path = table_path(spark, name, out_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_platform_tables(rows: DataFrame, kind: str, platforms: Iterable[str], out_dir: str | None = None) -> None:
    """Replace the dimension or fact tables of all platforms with one write; a platform without rows gets an empty table.

    Rows keep the id of their person or payload where they have one, so that streams into the same tables know them.
    """
    spark, columns = rows.sparkSession, [*KINDS[kind].names, *[c for c in ("person_id", "payload_id") if c in rows.columns]]
    path = f"{(out_dir or output_dir(spark)).rstrip('/')}/{kind}"
    named = rows.where(F.col("platform").isin(list(platforms))).select(
        *columns, F.concat(F.lower("platform"), F.lit(f"_{kind}")).alias("table_name")
    )
    named.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table_name").parquet(path)
    filled = {r["table_name"] for r in spark.read.schema(named.schema).parquet(path).select("table_name").distinct().collect()}
    for name in {f"{p.lower()}_{kind}" for p in platforms} - filled:
        spark.createDataFrame([], KINDS[kind]).write.parquet(table_path(spark, name, out_dir))


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet rows under a folder that earlier runs may have written to, or none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_once(rows: DataFrame, kind: str, key: list[str], out_dir: str | None = None, among: Column | None = None) -> None:
    """Append rows to the tables their ``table_name`` names, leaving out rows whose ``key`` is stored already.

    The key columns are stored with the rows, so a job or micro-batch that runs
    again, even after half of it was written, adds nothing twice. Only stored rows
    in the range of the new keys' first column are looked up. ``among`` narrows the
    stored rows that count.
    """
    spark = rows.sparkSession
    path = f"{(out_dir or output_dir(spark)).rstrip('/')}/{kind}"
    low, high = rows.agg(F.min(key[0]), F.max(key[0])).first()
    if low is None:
        return
    try:
        stored = spark.read.schema(T.StructType([*rows.schema.fields, *LINEAGE.fields]) if among is not None else rows.schema).parquet(path)
        stored = stored.where(F.col(key[0]).between(F.lit(low), F.lit(high)))
        rows = rows.join((stored.where(among) if among is not None else stored).select(*key), key, "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").partitionBy("table_name").parquet(path)


def read_output(spark: SparkSession, name: str, schema: T.StructType | None = None, out_dir: str | None = None) -> DataFrame:
    """A stored table by name. Of a dimension table that a stream keeps up to date, each person's latest rows."""
    kind = name.rpartition("_")[2]
    path = table_path(spark, name, out_dir)
    if kind != "dimension":
        return (spark.read.schema(schema or KINDS[kind]) if schema or kind in KINDS else spark.read).parquet(path)
    schema = schema or DIMENSION
    own = [f for f in VERSIONS.fields if f.name not in schema.names]
    rows = spark.read.schema(T.StructType([*schema.fields, *own])).parquet(path)
    return latest_versions(rows).select(*schema.names)


def latest_versions(rows: DataFrame) -> DataFrame:
    """Each person's rows of the highest version, rows that were loaded as a whole being the lowest; rows without a person all stay."""
    version = F.coalesce("version", F.lit(-1))
    last = F.max(version).over(Window.partitionBy("person_id"))
    known = rows.where("person_id is not null").withColumn("_last", last).where(version == F.col("_last")).drop("_last")
    return rows.where("person_id is null").unionByName(known)


def register_tables(spark: SparkSession, names: Iterable[str], out_dir: str | None = None) -> None:
    """Make stored tables readable from SQL under their own names, as temporary views."""
    for name in names:
        read_output(spark, name, out_dir=out_dir).createOrReplaceTempView(name)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_platform_tables(
    spark: SparkSession, kind: str, platforms, schema: T.StructType, out_dir: str | None = None
) -> DataFrame:
    """Stack the stored per-platform tables of one kind (``dimension`` or ``fact``) into one long table.

    Each row is tagged with the platform of the table it came from, so a
    fact row's own ``platform`` column is never trusted for the link.
    """
    parts = []
    for p in platforms:
        df = read_output(spark, f"{p.lower()}_{kind}", schema, out_dir)
        parts.append(df.select(F.lit(p).alias("platform"), *[c for c in df.columns if c != "platform"]))
    return union_all(parts)

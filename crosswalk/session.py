"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "crosswalk", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and Arrow transfer turned on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` when the session names one.

    Otherwise a ``_checkpoints`` folder beside the output tables, which live
    on the same shared storage, so every executor can read what another wrote.
    """
    from crosswalk.sources.tables import output_dir

    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{output_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def parallelism(spark: SparkSession) -> int:
    return int(spark.sparkContext.defaultParallelism)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's application.

    Functions that run on executors (the NumPy kernels, cell assignment, caller
    models) are pickled by reference to their module, so every worker must be
    able to import ``crosswalk``. The package is zipped once per application
    on the driver and added with ``addPyFile``, which sends it to every
    executor, also ones that join later.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="crosswalk-pyfiles-")) / "crosswalk.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, f.relative_to(pkg.parent).as_posix())
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)

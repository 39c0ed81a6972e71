"""Helpers shared by the corpus operators."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crosswalk.llm.common import FREE_SHUFFLES, saved, split_words


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_saved_rows_leave_no_shuffle_files_behind(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    kept = saved(counts)
    deadline = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert sorted(tuple(r) for r in kept.collect()) == [(k, 100) for k in range(100)]
    assert spark.conf.get(FREE_SHUFFLES) == setting


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_words_are_what_white_space_separates(kind):
    """Made-up texts, also without words, at the ends of a slice, and with spaces and separators outside ASCII."""
    rng = np.random.default_rng(3)
    texts = ["left out", "", None, " ", "a", " a", "a ", "\t\n\v\f\r ", "é\u00a0ü \u2003x\x1c\x85y", "\0 \x08\x0e"]
    texts += ["".join(rng.choice(list("abé \n\t"), rng.integers(0, 12))) for _ in range(300)] + [None, "left out"]
    for rows in (pa.array(texts, kind)[1:-1], pa.array(texts[:1], kind)[:0], pa.array([None, ""], kind)):
        words, starts = split_words(rows)
        wanted = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in rows.to_pylist()]
        assert words.type == kind and len(starts) == len(rows) + 1
        assert [words.to_pylist()[a:b] for a, b in zip(starts, starts[1:])] == wanted

import os

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] for r in rows}


@pytest.fixture(scope="session")
def frame(spark):
    """A table of documents from (doc_id, text) pairs, with columns that operators might want to add themselves."""
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("score", T.StringType()),
            T.StructField("key", T.StringType()),
            T.StructField("bucket", T.StringType()),
            T.StructField("N_words", T.StringType()),
        ]
    )
    return lambda pairs: spark.createDataFrame([(i, t, "s", None, "b", "n") for i, t in pairs], schema)

"""Test Arrow batching of texts sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from creektally.llm.tasks import make_arrow_udf


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(0, 1_000, 1, 1).select(
        F.lpad(F.col("id"), 20_000, "x").alias("text")
    )
    sizes_df = texts_df.select(
        make_arrow_udf(spark, get_batch_bytes, "long")("text").alias("size")
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 3 * 2**20

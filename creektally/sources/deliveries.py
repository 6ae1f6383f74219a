"""Split a stored feed into consecutive deliveries to simulate incremental arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.sources.snapshot import load

DEFAULT_DELIVERIES = 3


def with_delivery(
    spark: SparkSession, folder: str, name: str, deliveries: int
) -> DataFrame:
    """Load a table and add a zero-based ``delivery`` number based on row order within each file."""
    df = load(spark, folder, name)
    row_index = F.col("_metadata.row_index")
    max_file_rows = (df.select(F.max(row_index)).first()[0] or 0) + 1
    return df.withColumn("delivery", F.floor(row_index * deliveries / max_file_rows))


def split_into_deliveries(
    spark: SparkSession, folder: str, name: str, deliveries: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split a table into one DataFrame per delivery, with each row in exactly one of them."""
    df = with_delivery(spark, folder, name, deliveries)
    return [
        df.filter(F.col("delivery") == n).drop("delivery") for n in range(deliveries)
    ]

"""Read a Parquet table's schema from one file footer, avoiding Spark's schema inference job."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from creektally.sources import folders

_PARQUET_PACKAGE = "org.apache.parquet"
_SPARK_PARQUET_PACKAGE = "org.apache.spark.sql.execution.datasources.parquet"


def read_parquet_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of the first Parquet file at or under ``path``, or None if not found."""
    file_system, hadoop_path = folders.resolve_path(spark, path)
    data_file = file_system.exists(hadoop_path) and _find_first_data_file(
        file_system, hadoop_path
    )
    if not data_file:
        return None
    reader_cls, footer_cls, metadata_filters, format_cls, converter_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            f"{_PARQUET_PACKAGE}.hadoop.ParquetFileReader",
            f"{_PARQUET_PACKAGE}.hadoop.Footer",
            f"{_PARQUET_PACKAGE}.format.converter.ParquetMetadataConverter",
            f"{_SPARK_PARQUET_PACKAGE}.ParquetFileFormat",
            f"{_SPARK_PARQUET_PACKAGE}.ParquetToSparkSchemaConverter",
        )
    )
    metadata = reader_cls.readFooter(
        file_system.getConf(), data_file, metadata_filters.SKIP_ROW_GROUPS
    )
    converter = converter_cls(spark._jsparkSession.sessionState().conf())
    schema = format_cls.readSchemaFromFooter(
        footer_cls(data_file.getPath(), metadata), converter
    )
    return StructType.fromJson(json.loads(schema.json()))


def _find_first_data_file(file_system, hadoop_path):
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath()
        if not path.getName().startswith(("_", ".")):
            if data_file := (
                status if status.isFile() else _find_first_data_file(file_system, path)
            ):
                return data_file
    return None

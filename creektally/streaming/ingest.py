"""Streaming ingestion of the hosted service's features, instead of a full download per run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creektally import schemas
from creektally.execution import cached, run_concurrently, new_scratch_path
from creektally.operators.aggregates import get_latest_by_key
from creektally.operators.joins import union_by_name
from creektally.sources.service import (
    get_invalid_lines,
    classify_lines,
    get_valid_records,
)
from creektally.sources.snapshot import Snapshot
from creektally.sources.stored_tables import AppendOnlyTable, KeyedTable
from creektally.streaming.job import StreamJob


class ServiceIngest(StreamJob):
    """Upserts features into one typed table per layer and quarantines invalid lines.

    The record with the highest ``line_no`` is kept, so ``line_no`` must increase across downloads.
    """

    feeds = {"service_features": ("line_no", "layer", "feature_json")}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata_fields = schemas.fields(
            line_no=schemas.INTEGER, deliveries=schemas.INTEGER
        )
        self.layers = {
            name: KeyedTable(
                spark,
                f"{folder}/{name}",
                StructType(schema.fields + metadata_fields),
                ["globalid"],
            )
            for name, schema in schemas.LAYERS.items()
        }
        quarantine_fields = schemas.TABLES["service_features"].fields + schemas.fields(
            reason=schemas.TEXT
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", StructType(quarantine_fields)
        )

    def process(self, batch: DataFrame, version: int) -> None:
        with cached(classify_lines(batch)) as classified:
            upserts = [
                partial(self._upsert, classified, name, version) for name in self.layers
            ]
            quarantine_invalid = partial(
                self.quarantine.append, get_invalid_lines(classified), version
            )
            run_concurrently(self.spark, [*upserts, quarantine_invalid])

    def _upsert(self, classified: DataFrame, layer: str, version: int) -> None:
        features = get_valid_records(classified, layer).withColumn(
            "deliveries", F.lit(1)
        )
        self.layers[layer].absorb(
            version, _deduplicate_features(features), _deduplicate_features
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current layers for use as input to a season run."""
        return self._stored().declared()

    def _stored(self) -> Snapshot:
        return Snapshot._make(table.read() for table in self.layers.values())

    def result(self) -> DataFrame:
        layer_dfs = self._stored().with_decoded_times().layers()
        features = union_by_name(
            df.withColumn("layer", F.lit(name)) for name, df in layer_dfs.items()
        )
        return features.select(
            "layer", "globalid", "line_no", "deliveries", "parentglobalid", "EditDate"
        )


def _deduplicate_features(features: DataFrame) -> DataFrame:
    renamed = features.withColumnRenamed("deliveries", "seen")
    delivery_count = F.sum("seen").alias("deliveries")
    return get_latest_by_key(renamed, ["globalid"], "line_no", delivery_count).drop(
        "seen"
    )


def stream_service_ingest(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Stream the folder's download into the layer tables and return each feature's latest line."""
    return ServiceIngest(spark, out or new_scratch_path(spark, "ingest")).replay(folder)

"""Load a download from the hosted service into a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creektally import schemas
from creektally.execution import (
    materialize,
    release,
    new_scratch_path,
    repartition_if_needed,
)
from creektally.operators.aggregates import get_latest_by_key, with_group_aggregates
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import union_by_name
from creektally.plans.blockers import impossible_times
from creektally.sources.datasets import (
    is_finished,
    read_dataset,
    require_empty_path,
    write_bundle,
)
from creektally.sources.service import (
    get_invalid_lines,
    classify_lines,
    get_valid_records,
    read_download,
)
from creektally.sources.snapshot import Snapshot, table_file, table_path

QUARANTINE = "quarantine"
IMPOSSIBLE_TIMES = "impossible_times"
LEDGER = "ledger"

_ARCHIVE_FOLDER = "load_shelf"
_TIMESTAMP_COLUMNS = ("dtmDate", "CreationDate", "EditDate")
# Layer-specific columns that are coalesced into the subject and quantity output columns.
_SUBJECT_COLUMNS = ("strStream", "strLiveSpecies", "strCarcassSpecies", "strLastName")
_QUANTITY_COLUMNS = ("intNumRedds", "intNumCarcasses")


def get_latest_features(classified_lines: DataFrame, layer: str) -> DataFrame:
    """Deduplicate a layer's valid records by ``globalid``, keeping the highest ``line_no``."""
    features = get_valid_records(classified_lines, layer)
    return get_latest_by_key(features, ["globalid"], "line_no").selectExpr(
        *features.columns
    )


def get_line_statuses(classified_lines: DataFrame) -> DataFrame:
    """Return each line's record id and load status: ``loaded``, ``superseded`` or ``bad``."""
    lines = classified_lines.select("layer", "line_no", "feature.globalid")
    max_line_no = F.max("line_no").alias("last_line")
    valid_lines = with_group_aggregates(
        drop_null_rows(lines, "globalid"),
        ["layer", "globalid"],
        max_line_no,
        spread_by="line_no",
    )
    status = F.when(F.col("line_no") == F.col("last_line"), "loaded").otherwise(
        "superseded"
    )
    invalid_lines = lines.filter("globalid IS NULL").withColumn("status", F.lit("bad"))
    return invalid_lines.unionByName(
        valid_lines.select(*lines.columns, status.alias("status"))
    )


def load_download(lines: DataFrame, target: str, with_ledger: bool = False) -> Snapshot:
    """Write four typed tables and a quarantine table to ``target``, and return the snapshot.

    ``target`` can then be read as a regular snapshot. Each table has its declared columns plus the
    source ``line_no``. Out-of-range timestamps are set to null and reported in a separate table.
    ``with_ledger`` also writes the result of ``get_line_statuses``.
    """
    spark = lines.sparkSession
    if not is_finished(spark, target):
        # Partition the parsed lines so each layer and the quarantine scan only their own partition.
        partition_key = F.when(F.isnull("reason"), F.col("layer")).otherwise(QUARANTINE)
        keyed_lines = classify_lines(
            repartition_if_needed(lines, "line_no", effort=4)
        ).withColumn(_ARCHIVE_FOLDER, partition_key)
        classified_lines = materialize(keyed_lines, partitionBy=_ARCHIVE_FOLDER)

        def read_partition(name: str) -> DataFrame:
            return classified_lines.filter(F.col(_ARCHIVE_FOLDER) == name).drop(
                _ARCHIVE_FOLDER
            )

        tables = {
            table_file(layer): get_latest_features(read_partition(layer), layer)
            for layer in schemas.LAYERS
        }
        tables[QUARANTINE] = get_invalid_lines(read_partition(QUARANTINE))
        features = classified_lines.select("layer", "feature.*")
        tables[IMPOSSIBLE_TIMES] = impossible_times(
            features, F.col("layer"), *_TIMESTAMP_COLUMNS
        )
        if with_ledger:
            tables[LEDGER] = get_line_statuses(classified_lines)
        write_bundle(tables, target)
        release(classified_lines)
    lineage_fields = schemas.fields(line_no=schemas.INTEGER)
    return Snapshot._make(
        read_dataset(
            spark, table_path(target, layer), StructType(schema.fields + lineage_fields)
        )
        for layer, schema in schemas.LAYERS.items()
    )


def service_layers_load(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the download in ``folder`` and read back the loaded records and quarantined lines."""
    out = out or new_scratch_path(spark, "service-load")
    require_empty_path(spark, out)
    lines = read_download(spark, folder)
    layers = load_download(lines, out).with_decoded_times().layers()
    loaded_records = union_by_name(
        df.withColumn("layer", F.lit(name)) for name, df in layers.items()
    )
    invalid_lines = read_dataset(spark, f"{out}/{QUARANTINE}", lines.schema)
    dfs_by_status = {"loaded": loaded_records, "bad": invalid_lines}
    return union_by_name(
        df.withColumn("status", F.lit(status)) for status, df in dfs_by_status.items()
    ).select(
        "line_no",
        "layer",
        "status",
        "globalid",
        "objectid",
        "parentglobalid",
        F.coalesce(*_SUBJECT_COLUMNS).alias("subject"),
        F.coalesce(*_QUANTITY_COLUMNS).alias("quantity"),
        "dtmDate",
        "CreationDate",
        "SHAPE.*",
    )

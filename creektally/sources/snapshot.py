"""Read, validate and write a data directory's input tables, each stored as ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from creektally import schemas
from creektally.operators.timestamps import decode_epoch_ms
from creektally.sources import folders
from creektally.sources.datasets import read_table, require_empty_path, write_bundle
from creektally.sources.footers import read_parquet_schema


class SnapshotError(ValueError):
    """Raised when a snapshot is missing a required table or column, or has a type mismatch."""


class Snapshot(NamedTuple):
    """A point-in-time snapshot of the four field data layers."""

    surveys: DataFrame
    live_fish: DataFrame
    carcasses: DataFrame
    observers: DataFrame

    def layers(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by layer name."""
        return self._asdict()

    def declared(self) -> "Snapshot":
        """Return a snapshot with only the columns declared in each layer's schema."""
        return self._make(map(_select_declared_columns, schemas.LAYERS, self))

    def with_decoded_times(self) -> "Snapshot":
        """Return a snapshot with carcass epoch milliseconds converted to UTC timestamps."""
        decoded_df = decode_epoch_ms(self.carcasses, schemas.CARCASS_EPOCH_COLUMNS)
        return self._replace(carcasses=decoded_df)


def table_file(name: str) -> str:
    """Return a table's name within a data directory. It may refer to a file or a directory."""
    return f"{name}.parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{folder}/{table_file(name)}"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the declared columns of one table, validated by ``read_verified``."""
    return load_all(spark, folder, name)[0]


def load_all(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Load the declared columns of several tables, validated by ``read_verified``."""
    return list(
        map(_select_declared_columns, names, read_verified(spark, folder, *names))
    )


def read_verified(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read tables with all their stored columns and validate them against the declared schemas.

    Extra columns are allowed, and timezone-aware timestamps are read as UTC. All validation errors
    are reported in a single ``SnapshotError``.
    """
    tables = [_open_in_utc(spark, table_path(folder, name)) for name in names]
    if errors := [
        error
        for name, table in zip(names, tables)
        for error in _get_validation_errors(name, table)
    ]:
        raise SnapshotError(f"Cannot use the snapshot in {folder}: {'; '.join(errors)}")
    return tables


def read_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Read and validate the four layers of an offline snapshot."""
    return Snapshot(*read_verified(spark, folder, *schemas.LAYERS))


def write_snapshot(snapshot: Snapshot, folder: str) -> None:
    """Write the four layers to a new directory in the layout that ``read_snapshot`` expects."""
    require_empty_path(snapshot.surveys.sparkSession, folder)
    write_bundle(
        {table_file(name): df for name, df in snapshot.layers().items()}, folder
    )


def _select_declared_columns(name: str, table: DataFrame) -> DataFrame:
    columns = schemas.TABLES[name].names
    return table if table.columns == columns else table.selectExpr(*columns)


def _open_in_utc(spark: SparkSession, path: str) -> DataFrame | None:
    if (schema := read_parquet_schema(spark, path)) is None:
        return None
    return read_table(
        spark, folders.literally(path), StructType(list(map(_to_utc_field, schema)))
    )


def _to_utc_field(field: StructField) -> StructField:
    is_tz_aware = isinstance(field.dataType, TimestampType)
    return StructField(field.name, schemas.TIME if is_tz_aware else field.dataType)


def _get_validation_errors(name: str, table: DataFrame | None) -> list[str]:
    if table is None:
        return [f"table {name} is missing"]
    actual_types = {field.name: field.dataType.simpleString() for field in table.schema}
    errors = []
    for field in schemas.TABLES[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {name}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors

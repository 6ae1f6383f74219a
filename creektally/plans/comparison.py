"""Diff two backups and identify the affected report years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructType,
    TimestampType,
    VariantType,
)

from creektally import schemas
from creektally.codes import UTC
from creektally.functions import stored_column
from creektally.functions.text import remove_braces
from creektally.functions.times import from_epoch_ms, parse_utc_text
from creektally.operators.joins import union_by_name
from creektally.operators.timestamps import without_local_copies
from creektally.plans import layouts
from creektally.plans.backup import read_backup
from creektally.sources.snapshot import Snapshot, SnapshotError


def compare_backups(spark: SparkSession, before_dir: str, after_dir: str) -> DataFrame:
    """Return one row per ``dataset`` and ``globalid`` that was ``added``, ``removed`` or ``changed``.

    All columns except local timestamp copies are compared as stored, including undeclared ones. A
    column missing from one backup is treated as null there. Columns whose type changed are compared
    as strings, and map entry order is ignored. ``changed_fields`` lists the columns that differ.
    ``year_before`` and ``year_after`` are the report years of the record's survey in each backup.
    """
    backups = {
        "before": _read_complete_backup(spark, before_dir),
        "after": _read_complete_backup(spark, after_dir),
    }
    changes = union_by_name(map(_diff_records, schemas.LAYERS, *backups.values()))
    for side, backup in backups.items():
        survey_years = backup.surveys.select(
            F.col("globalid").alias(f"survey_{side}"),
            F.year(parse_utc_text("dtmDate")).alias(f"year_{side}"),
        )
        changes = changes.join(survey_years, f"survey_{side}", "left").drop(
            f"survey_{side}"
        )
    return changes


def _read_complete_backup(spark: SparkSession, backup_dir: str) -> Snapshot:
    snapshot = read_backup(spark, backup_dir)
    errors = [
        f"column {name} of {layouts.BACKUP[layer]} is missing"
        for layer, df in snapshot.layers().items()
        for name in schemas.LAYERS[layer].names
        if name not in df.columns
    ]
    if errors:
        raise SnapshotError(
            f"Cannot use the backup in {backup_dir}: {'; '.join(errors)}"
        )
    return Snapshot._make(map(without_local_copies, snapshot))


def _diff_records(layer: str, before: DataFrame, after: DataFrame) -> DataFrame:
    sides = {"before": before, "after": after}

    def get_field(side: str, name: str) -> Column:
        return F.col(side)[name]

    def has_changed(name: str) -> Column:
        dtypes = {
            s: df.schema[name].dataType for s, df in sides.items() if name in df.columns
        }
        if len(dtypes) == 1:
            return get_field(*dtypes, name).isNotNull()
        type_changed = len({dtype.simpleString() for dtype in dtypes.values()}) > 1
        normalize = _to_string if type_changed else _to_comparable
        old_value, new_value = (
            normalize(get_field(side, name), dtype) for side, dtype in dtypes.items()
        )
        return ~old_value.eqNullSafe(new_value)

    def get_survey_id(side: str) -> Column:
        survey_id = get_field(
            side, "globalid" if layer == "surveys" else "parentglobalid"
        )
        return (remove_braces(survey_id) if layer == "observers" else survey_id).alias(
            f"survey_{side}"
        )

    old_df, new_df = (
        df.select("globalid", F.struct(*map(stored_column, df.columns)).alias(side))
        for side, df in sides.items()
    )
    changed_fields = [
        F.when(has_changed(name), name)
        for name in sorted({*before.columns, *after.columns})
    ]
    added_or_removed = F.when(F.isnull("before"), "added").when(
        F.isnull("after"), "removed"
    )
    diff_df = old_df.join(new_df, "globalid", "full").select(
        F.lit(layouts.BACKUP[layer]).alias("dataset"),
        "globalid",
        added_or_removed.otherwise("changed").alias("change_type"),
        F.when(added_or_removed.isNull(), F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        *map(get_survey_id, sides),
    )
    return diff_df.filter("NOT changed_fields <=> ''")


def _to_comparable(value: Column, kind: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays and variants to JSON."""
    match kind:
        case MapType():
            entry_type = StructType(
                schemas.fields(key=kind.keyType, value=kind.valueType)
            )
            return F.sort_array(
                _to_comparable(F.map_entries(value), ArrayType(entry_type))
            )
        case ArrayType():
            return F.transform(
                value, lambda element: _to_comparable(element, kind.elementType)
            )
        case StructType():
            fields = (
                _to_comparable(value[field.name], field.dataType).alias(field.name)
                for field in kind
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case VariantType():
            return F.to_json(value)
    return value


def _to_string(value: Column, kind: DataType) -> Column:
    """Convert to a string: nested values as JSON, zoned timestamps in UTC in any session zone."""
    if isinstance(kind, ArrayType | MapType | StructType):
        return F.to_json(_to_comparable(value, kind), {"timeZone": UTC})
    if isinstance(kind, TimestampType):
        value = F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), from_epoch_ms(F.lit(0))
        )
    return value.cast("string")

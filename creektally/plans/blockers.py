"""Find values that block the report: malformed clock times, null names, out-of-range epochs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.functions.clocks import is_clock_time
from creektally.functions.times import from_epoch_ms
from creektally.operators.columns import drop_null_rows
from creektally.sources.snapshot import load_all


def find_blockers(surveys: DataFrame, observers: DataFrame) -> DataFrame:
    """Return one row per invalid value in surveys with a date and observers with a survey ID."""
    dated_surveys = drop_null_rows(surveys, "dtmDate")
    linked_observers = drop_null_rows(observers, "parentglobalid")
    clock_times = _unpivot_bad_values(
        dated_surveys, "surveys", "bad_clock", "dtmManualTimeStart", "dtmManualTimeEnd"
    )
    names = _unpivot_bad_values(
        linked_observers, "observers", "null_name", "strFirstName", "strLastName"
    )
    return clock_times.filter(~is_clock_time("bad_value")).unionByName(
        names.filter("bad_value IS NULL")
    )


def impossible_times(
    records: DataFrame, layer: str | Column, *epoch_fields: str
) -> DataFrame:
    """Return epoch milliseconds outside the timestamp range, in the ``find_blockers`` schema."""
    epochs = drop_null_rows(
        _unpivot_bad_values(records, layer, "impossible_time", *epoch_fields),
        "bad_value",
    )
    out_of_range = epochs.filter(from_epoch_ms("bad_value").isNull())
    return out_of_range.withColumn("bad_value", F.col("bad_value").cast("string"))


def _unpivot_bad_values(
    records: DataFrame, layer: str | Column, problem: str, *fields: str
) -> DataFrame:
    id_columns = [F.lit(layer).alias("layer"), "globalid"]
    return records.unpivot(id_columns, list(fields), "field_name", "bad_value").select(
        "layer", "globalid", "field_name", F.lit(problem).alias("problem"), "bad_value"
    )


def report_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """List the values from all years that would fail a strict season run, for bulk correction."""
    return find_blockers(*load_all(spark, folder, "surveys", "observers"))

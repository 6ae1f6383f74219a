"""Helpers for building small test input tables. Columns omitted from a record are null."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creektally import schemas


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def point(x: float | None, y: float | None) -> dict:
    """Build a ``SHAPE`` value."""
    return {"x": x, "y": y}


def survey(globalid: str, when: str | None = "2022-11-01 20:00", **values) -> dict:
    """Build a survey record, by default for Alder Creek and created at the visit time."""
    timestamps = {"dtmDate": at(when), "CreationDate": at(when)}
    return {"globalid": globalid, "strStream": "Alder", **timestamps, **values}


def sighting(parent: str | None, **values) -> dict:
    """Build a live fish record, by default for one male chum."""
    return {
        "parentglobalid": parent,
        "strLiveSpecies": "Chum",
        "strLiveSex": "M",
        **values,
    }


def find(
    parent: str | None, count: int | None = 1, counted: str | None = "no", **values
) -> dict:
    """Build a carcass record, by default for female chum."""
    fields = {"intNumCarcasses": count, "ysnCountedLast": counted, "strCarcassSex": "F"}
    return {"parentglobalid": parent, "strCarcassSpecies": "Chum", **fields, **values}


def observer(parent: str | None, first_name: str | None, last_name: str | None) -> dict:
    """Build an observer record, wrapping the survey ID in braces to match the source data."""
    braced_id = parent and f"{{{parent}}}"
    return {
        "parentglobalid": braced_id,
        "strFirstName": first_name,
        "strLastName": last_name,
    }


def edit(edit_id: int, edit_type: str, record: dict) -> dict:
    """Build an edit record synced ``edit_id`` seconds after the start of 2025."""
    synced_at = datetime(2025, 1, 1) + timedelta(seconds=edit_id)
    return (
        dict(edit_id=edit_id, edit_type=edit_type, synced_at=synced_at, objectid=0)
        | record
    )


def create_arrow_table(table_name: str, records: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with the declared schema, generating missing IDs and line numbers."""
    records_with_ids = [
        {
            "globalid": f"{table_name}-{number}",
            "objectid": number,
            "line_no": number,
            **record,
        }
        for number, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(
        records_with_ids, to_arrow_schema(schemas.TABLES[table_name])
    )


def records_to_df(
    spark: SparkSession, table_name: str, records: Sequence[dict]
) -> DataFrame:
    """Convert records to a DataFrame with the table's declared schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, records), schemas.TABLES[table_name]
    )


def rows_to_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Convert tuples to a DataFrame with the given DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)

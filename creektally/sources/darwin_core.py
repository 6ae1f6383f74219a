"""Read and write Darwin Core Archives: delimited text tables and a descriptor that links them.

An archive is a folder with one core table and optional extensions. Each table's first column is
the id of a core row. The format is specified in the Darwin Core Text Guide.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple
from xml.etree import ElementTree as xml

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creektally.execution import run_concurrently
from creektally.sources import folders
from creektally.sources.datasets import (
    mark_finished,
    read_dataset,
    require_finished,
    write_dataset,
)

DESCRIPTOR_FILE = "meta.xml"

# Darwin Core namespaces, and the attributes describing the CSV dialect of ``write_dataset``.
_TEXT_NAMESPACE = "http://rs.tdwg.org/dwc/text/"
_TERM_NAMESPACE = "http://rs.tdwg.org/dwc/terms/"
_DIALECT = {
    "encoding": "UTF-8",
    "fieldsTerminatedBy": ",",
    "fieldsEnclosedBy": '"',
    "linesTerminatedBy": r"\n",
    "ignoreHeaderLines": "1",
    "dateFormat": "YYYY-MM-DD",
}


class Field(NamedTuple):
    """A column's name, SQL type and Darwin Core term."""

    name: str
    kind: str
    term: str


class ArchiveTable(NamedTuple):
    """An archive table's row type, columns and constant-valued terms."""

    row_type: str
    fields: tuple[Field, ...]
    constants: tuple[tuple[str, str], ...] = ()

    @property
    def folder(self) -> str:
        """The table's folder, relative to the archive root."""
        return self.row_type.lower()


def write_archive(tables: Mapping[ArchiveTable, DataFrame], archive: str) -> None:
    """Write an archive with the first table as its core. Only declared columns are exported."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(table: ArchiveTable) -> None:
        projected = tables[table].select(*(field.name for field in table.fields))
        write_dataset(projected, f"{archive}/{table.folder}", "csv")

    run_concurrently(spark, (partial(write_table, table) for table in tables))
    descriptor = xml.Element("archive", xmlns=_TEXT_NAMESPACE)
    for index, table in enumerate(tables):
        file_names = folders.list_names(spark, f"{archive}/{table.folder}")
        descriptor.append(
            _build_table_descriptor(table, file_names, is_core=index == 0)
        )
    xml.indent(descriptor)
    descriptor_xml = xml.tostring(descriptor, "UTF-8", xml_declaration=True).decode()
    folders.write_text(spark, f"{archive}/{DESCRIPTOR_FILE}", descriptor_xml)
    mark_finished(spark, archive)


def read_archive_table(
    spark: SparkSession, archive: str, table: ArchiveTable
) -> DataFrame:
    """Read one table from a completed archive. CSV does not distinguish empty strings from nulls."""
    require_finished(spark, archive)
    schema = StructType.fromDDL(
        ", ".join(f"{field.name} {field.kind}" for field in table.fields)
    )
    return read_dataset(spark, f"{archive}/{table.folder}", schema, "csv")


def _build_table_descriptor(
    table: ArchiveTable, file_names: list[str], is_core: bool
) -> xml.Element:
    table_tag, id_tag = ("core", "id") if is_core else ("extension", "coreid")
    element = xml.Element(table_tag, _DIALECT, rowType=_TERM_NAMESPACE + table.row_type)
    locations = xml.SubElement(element, "files")
    for name in file_names:
        if name.endswith(".csv"):
            xml.SubElement(locations, "location").text = f"{table.folder}/{name}"
    xml.SubElement(element, id_tag, index="0")
    for index, field in enumerate(table.fields):
        element.append(xml.Comment(f" {field.name} "))
        xml.SubElement(
            element, "field", index=str(index), term=_TERM_NAMESPACE + field.term
        )
    for term, value in table.constants:
        xml.SubElement(element, "field", default=value, term=_TERM_NAMESPACE + term)
    return element

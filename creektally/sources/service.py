"""Read and validate JSON Lines features downloaded from the hosted service.

A download is a table of ``line_no``, ``layer`` and ``feature_json``. A line is *valid* if its layer
is known and its text is one complete JSON object with a string ``globalid`` attribute. In a valid
line, unknown attributes are ignored and values of the wrong type become null.
"""

import uuid
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from creektally import schemas
from creektally.execution import materialize
from creektally.functions.times import from_epoch_ms
from creektally.operators.joins import union_by_name
from creektally.sources import folders
from creektally.sources.snapshot import SnapshotError, load

_GEOMETRY_COLUMN = "SHAPE"
# Randomize these keys so that an input line cannot spoof the wrapper array it is parsed in or the
# end sentinel that follows it.
_LIST, _END = (f"{name}_{uuid.uuid4().hex}" for name in ("list", "end"))
_JSON_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# Metadata files that file systems and Spark write alongside an export's data files.
_IGNORED_FILE_PATTERNS = ("_SUCCESS", ".*.crc", ".DS_Store")
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_download(spark: SparkSession, folder: str) -> DataFrame:
    """Load the download stored in a data directory's ``service_features`` table."""
    return load(spark, folder, "service_features")


def open_feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's JSON Lines files, one directory per layer, as input for ``number_lines``.

    Spark ignores hidden paths. To prevent silent data loss, an export is rejected if it contains
    any other than known metadata files.
    """
    paths = {layer: f"{folder}/{layer}" for layer in schemas.LAYERS}
    if missing := [
        layer for layer, path in paths.items() if not folders.exists(spark, path)
    ]:
        raise SnapshotError(
            f"The export in {folder} has no folder for {', '.join(missing)}"
        )
    for hidden_path in (
        entry
        for path in paths.values()
        for entry in folders.find_hidden_paths(spark, path)
    ):
        if not any(
            fnmatchcase(hidden_path.rpartition("/")[2], pattern)
            for pattern in _IGNORED_FILE_PATTERNS
        ):
            raise SnapshotError(
                f"{hidden_path} has a hidden name and cannot be read; rename or move it"
            )
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    return union_by_name(
        reader.text(folders.literally(path)).select(
            F.lit(layer).alias("layer"),
            F.url_decode(
                F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
            ).alias("file"),
            F.col("_metadata.file_block_start").alias("stretch"),
            F.col("value").alias("feature_json"),
        )
        for layer, path in paths.items()
    )


def number_lines(raw_df: DataFrame) -> DataFrame:
    """Convert exported lines to the download schema, plus each line's ``file`` and ``file_line``.

    ``line_no`` starts at 1 per layer, follows file name order and includes empty lines.
    """
    # IDs are consecutive within each file split. Materialize the lines to keep the IDs stable.
    lines = materialize(raw_df.withColumn("id", F.monotonically_increasing_id()))

    def compute_offset(*partition_keys: str) -> Column:
        running_window = Window.partitionBy(*partition_keys).orderBy("file", "stretch")
        return F.sum("lines").over(running_window) - F.col("last_id")

    split_keys = ["layer", "file", "stretch"]
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    offsets = {
        "in_layer": compute_offset("layer"),
        "in_file": compute_offset("layer", "file"),
    }
    return lines.join(materialize(splits.withColumns(offsets)), split_keys).selectExpr(
        "id + in_layer AS line_no",
        "layer",
        "feature_json",
        "file",
        "id + in_file AS file_line",
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed ``feature`` and its rejection ``reason``, which is null if valid.

    Both loading and quarantining use this classification. Only invalid lines keep their raw text.
    """
    # The generator blocks predicate pushdown, which could otherwise make Spark reparse each line.
    parsed = lines.withColumn(
        "parsed", F.explode(F.array(_parse_json_line(*_feature_fields())))
    )
    feature = F.get(f"parsed.{_LIST}", 0)
    # The parser flags both type mismatches and syntax errors as corrupt records. To distinguish
    # them, reparse the few flagged lines without any data fields.
    reparse_ok = F.exists(F.array(_parse_json_line()), _is_single_object)
    parse_ok = _is_single_object(F.col("parsed"))
    is_well_formed = F.when(F.isnull("parsed.broken"), parse_ok).otherwise(reparse_ok)
    has_id = F.schema_of_variant(feature["attributes"]["globalid"]).eqNullSafe("STRING")
    reason = (
        F.when(
            F.col("layer").isNull() | ~F.col("layer").isin(*schemas.LAYERS),
            "unknown_layer",
        )
        .when(~is_well_formed, "not_a_json_object")
        .when(~has_id, "no_globalid")
    )
    attributes = feature["attributes"]
    attributes = attributes.withField(
        "globalid", attributes["globalid"].try_cast("string")
    )
    classified_df = parsed.withColumn("reason", F.explode(F.array(reason)))
    return classified_df.withColumns(
        {
            "feature": F.when(
                F.isnull("reason"),
                attributes.withField(_GEOMETRY_COLUMN, _extract_point(feature)),
            ),
            "feature_json": F.when(F.isnotnull("reason"), F.col("feature_json")),
        }
    ).drop("parsed")


def get_valid_records(classified_df: DataFrame, layer: str) -> DataFrame:
    """Return a layer's valid lines as typed records, with ``line_no`` as the last column."""
    valid_df = classified_df.filter(F.isnull("reason") & (F.col("layer") == layer))
    return valid_df.select(*map(_extract_typed_field, schemas.LAYERS[layer]), "line_no")


def get_invalid_lines(classified_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection ``reason``."""
    return classified_df.filter(F.isnotnull("reason")).drop("feature")


def _feature_fields() -> list[str]:
    """Build DDL fields covering all layers. ``globalid`` is a variant to preserve its JSON type."""
    fields = (field for schema in schemas.LAYERS.values() for field in schema)
    ddl_types = {schemas.TEXT: "string", schemas.INTEGER: "long", schemas.TIME: "long"}
    field_types = {
        field.name: ddl_types[field.dataType]
        for field in fields
        if field.name != _GEOMETRY_COLUMN
    }
    field_types["globalid"] = "variant"
    attributes = ", ".join(
        f"{name}: {ddl_type}" for name, ddl_type in field_types.items()
    )
    return [
        f"attributes: struct<{attributes}>",
        "geometry: struct<x: string, y: string>",
    ]


def _parse_json_line(*fields: str) -> Column:
    """Parse a line wrapped in an array with an end sentinel, as parsing stops after one value."""
    return F.from_json(
        F.concat(
            F.lit(f'{{"{_LIST}":['), "feature_json", F.lit(f',{{"{_END}":true}}]}}')
        ),
        f"{_LIST} array<struct<{', '.join([*fields, f'{_END}: boolean'])}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(parsed: Column) -> Column:
    return parsed["broken"].isNull() & F.get(parsed[_LIST], 1)[_END].isNotNull()


def _extract_typed_field(field: StructField) -> Column:
    value = F.col(f"feature.{field.name}")
    return (
        from_epoch_ms(value).alias(field.name)
        if field.dataType == schemas.TIME
        else value
    )


def _extract_point(feature: Column) -> Column:
    geometry = feature["geometry"]

    def parse_coordinate(axis: str) -> Column:
        return (
            F.when(geometry[axis].rlike(_JSON_NUMBER), geometry[axis])
            .cast("double")
            .alias(axis)
        )

    return F.when(
        geometry.isNotNull(), F.struct(parse_coordinate("x"), parse_coordinate("y"))
    )

"""Lossless reading and writing of the billing tables as CSV or JSON Lines landing files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.sources.schemas import COLUMNS, require_columns, get_schema_ddl

TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Quotes are doubled and lines end in LF. An unquoted empty field is null; "" is an empty string.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WRITE_OPTIONS = {
    "csv": {**TIMESTAMP_OPTIONS, **CSV_DIALECT},
    "json": {**TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}
FILE_FORMATS = tuple(WRITE_OPTIONS)

# Landing files compress about 10:1. Higher compression levels are slower for little gain.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Gzipped files and multiline CSV files are not splittable, so limit each file to a size that one
# task can process.
ROWS_PER_FILE = 1_000_000


def write_landing_files(
    raw_df: DataFrame, file_format: str, folder: str, gzipped: bool = False
) -> None:
    """Export a raw table to a new folder. The reader supports both plain and gzipped files."""
    options = WRITE_OPTIONS[file_format] | (GZIP_OPTIONS if gzipped else {})
    writer = raw_df.write.format(file_format).options(**options)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).save(folder)


def read_landing_files(
    spark: SparkSession, table: str, file_format: str, folder: str
) -> DataFrame:
    """Read a table's files with its declared schema, failing on malformed rows.

    Every CSV file must have a header with the declared columns, in the declared order. Every JSON
    file must include each column as a key in at least one row, even if its value is null.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(f"unknown landing format: {file_format}")
    reader = spark.read.schema(get_schema_ddl(table)).option("mode", "FAILFAST")
    if file_format == "json":
        require_columns(table, _find_common_json_keys(spark, table, folder))
        return reader.json(folder)
    # Spark maps unquoted empty fields to the ``nullValue`` sentinel and then to null. With the
    # default empty sentinel, quoted empty strings would also become null.
    options = {**CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    require_columns(table, spark.read.options(**options).csv(folder).columns)
    return reader.options(**options, enforceSchema=False).csv(folder)


def _find_common_json_keys(spark: SparkSession, table: str, folder: str) -> list[str]:
    keys_by_line = spark.read.text(folder).selectExpr(
        "_metadata", "json_object_keys(value) AS keys"
    )
    has_key_exprs = (
        F.bool_or(F.array_contains("keys", name)).alias(name) for name in COLUMNS[table]
    )
    keys_by_file = keys_by_line.groupBy("_metadata.file_path").agg(*has_key_exprs)
    in_all_files = keys_by_file.agg(
        *(F.bool_and(name).alias(name) for name in COLUMNS[table])
    ).first()
    return [name for name in COLUMNS[table] if in_all_files[name] is not False]

"""Ingest CSV extracts into a typed table and quarantine malformed records.

Files are UTF-8 with a header row, comma delimiters and LF line endings. Quotes inside a quoted
field are escaped by doubling. An unquoted empty field is null; a quoted one is an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit, nullif, unix_micros, when
from pyspark.sql.types import StructField, TimestampNTZType

from martwright.functions.rules import all_not_null
from martwright.operators.frames import stage, materialize_temporarily
from martwright.storage.folders import HadoopPath, escape_glob, unique_name
from martwright.storage.store import Store
from martwright.storage.tables import Table

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from values containing quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A plain cast would accept a bare year as a timestamp and drop a time zone without converting it.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_CORRUPT_RECORD_COLUMN = "misshapen_record"


def get_quarantine_table(table: Table) -> Table:
    """Return the table for rejected records. `raw_record` is set if the field count was wrong."""
    return Table(
        f"{table.name}_quarantine",
        "file_path string, reason string, raw_values array<string>, raw_record string",
    )


def get_load_log_table(table: Table) -> Table:
    """Return the table of file metadata at load time. `modified` is in Unix microseconds."""
    return Table(f"{table.name}_files", "path string, length bigint, modified bigint")


def write_extract(df: DataFrame, output_dir: str, rows_per_file: int = 200_000) -> None:
    """Write a DataFrame to a new directory in the CSV format that `ingest_extracts` reads.

    Fields may contain line breaks, so files are not splittable. The rows per file are therefore
    capped.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    string_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        output_dir
    )


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType == TimestampNTZType():
        raw_value = when(raw_value.rlike(_TIMESTAMP_PATTERN), raw_value)
    return raw_value.try_cast(field.dataType)


def read_extracts(spark: SparkSession, paths: list[str], table: Table) -> DataFrame:
    """Read CSV files into typed columns, adding the quarantine columns for malformed records.

    The read fails if a file's header does not match the table's columns.
    """
    string_schema = ", ".join(
        f"{name} string" for name in [*table.columns, _CORRUPT_RECORD_COLUMN]
    )
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        [escape_glob(path) for path in paths],
        schema=string_schema,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # Spark reads any field equal to this sentinel as null, so it must never occur in the data.
        nullValue=unique_name("null"),
    )
    cast_errors = (
        when(
            all_not_null(field.name) & _cast_field(field).isNull(),
            f"{field.name} is not a {field.dataType.simpleString()}",
        )
        for field in table.schema
    )
    errors = concat_ws(
        "; ",
        when(all_not_null(_CORRUPT_RECORD_COLUMN), "wrong number of fields"),
        *cast_errors,
    )
    return raw_df.withColumn("reason", nullif(errors, lit(""))).select(
        *(_cast_field(field).alias(field.name) for field in table.schema),
        "_metadata.file_path",
        "reason",
        when(all_not_null("reason"), array(*table.columns)).alias("raw_values"),
        col(_CORRUPT_RECORD_COLUMN).alias("raw_record"),
    )


def ingest_extracts(
    store: Store, input_dir: str, table: Table, files_per_commit: int = 10_000
) -> DataFrame:
    """Incrementally load new files under `input_dir` and return the target table.

    Files are identified by their full path. A file that has changed since it was loaded fails the
    job, because its new records cannot be identified. Valid rows, quarantined records and the load
    log are committed atomically.
    """
    spark = store.spark
    load_log = get_load_log_table(table)
    input_files = _list_files(HadoopPath(spark, input_dir), load_log)
    new_files = input_files.join(store.read(load_log), load_log.columns, "left_anti")
    if modified_file := new_files.join(
        store.read(load_log), "path", "left_semi"
    ).first():
        raise ValueError(f"{modified_file.path} has changed since it was loaded")

    def get_next_batch() -> list[Row]:
        pending_files = input_files.join(store.read(load_log), "path", "left_anti")
        return pending_files.orderBy("path").take(files_per_commit)

    while paths := [file.path for file in get_next_batch()]:
        with materialize_temporarily(
            read_extracts(spark, paths, table)
        ) as records, store.commit() as transaction:
            transaction.append(table, records.where(~all_not_null("reason")))
            transaction.append(
                get_quarantine_table(table), records.where(all_not_null("reason"))
            )
            transaction.append(
                load_log, new_files.where(col("path").between(paths[0], paths[-1]))
            )
    return store.read(table)


def _list_files(input_dir: HadoopPath, load_log: Table) -> DataFrame:
    if not input_dir.exists():
        return load_log.empty(input_dir.spark)
    reader = input_dir.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    modified = unix_micros("modificationTime").alias("modified")
    return stage(
        reader.load(escape_glob(input_dir.path)).select("path", "length", modified)
    )

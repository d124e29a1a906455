"""Read and write the CSV dialect used for data exchange.

Files are UTF-8 and comma-delimited, with a header. Fields are quoted only where needed, with inner quotes doubled.
Null is an empty field, booleans are ``True`` and ``False``, and timestamps look like
``2024-01-31 23:59:59.123000+00:00``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.functions.text import empty_as_null, quote_identifier
from tastelab.functions.times import parse_instant, parse_timestamp_or_fail
from tastelab.operators.joins import skew_join
from tastelab.operators.running import with_row_number
from tastelab.sources.storage import scratch_table

# A file with quoted line breaks is not splittable, so cap the file size to keep downstream scans parallel.
ROWS_PER_FILE = 250_000
# monotonically_increasing_id() stores the row's index within its partition in the lower 33 bits.
_ROWS_PER_TASK = 2**33

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8", "timeZone": "UTC"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "maxRecordsPerFile": ROWS_PER_FILE,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output."""
    bool_cols = {
        name: F.col(quote_identifier(name))
        for name, dtype in rows.dtypes
        if dtype == "boolean"
    }
    formatted_cols = {
        name: F.when(column, "True").when(~column, "False")
        for name, column in bool_cols.items()
    }
    rows.withColumns(formatted_cols).write.options(**_WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    strict_times: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or folder with the given schema, matching columns by header name.

    Only empty fields are read as null, and strings such as 'None' and '007' are preserved. Malformed numbers become
    null, as do malformed timestamps unless ``strict_times`` is set, in which case they raise an error. If the schema
    has a ``line_no`` column and the files do not, it is filled with unique numbers ordered by file path and then by
    position in the file. Disabling ``multi_line`` makes large files splittable, but fields must not contain line
    breaks.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    ).csv(path)
    missing = [name for name in schema if name not in raw_df.columns]
    if set(missing) - {"line_no"}:
        raise ValueError(f"{path} lacks the columns {missing}.")
    typed_cols = {
        name: _cast_column(F.col(name), schema[name], strict_times)
        for name in schema
        if name not in missing
    }
    if missing:
        raw_df = _with_line_numbers(raw_df)
    return raw_df.withColumns(typed_cols).select(*schema)


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder, inferring its schema in an extra pass.

    A parallel scan first checks for lines that are not complete records. If there are none, multi-line mode is
    disabled so that the files are splittable.
    """
    multi_line = (
        not spark.read.text(path)
        .filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, inferSchema=True
    ).csv(path)


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV and return the reloaded data, raising an error if the round trip changed it."""
    write_csv(rows, path)
    reloaded_df = read_csv(rows.sparkSession, path, dict(rows.dtypes))
    if _compute_fingerprint(reloaded_df) != _compute_fingerprint(rows):
        raise ValueError(f"The rows read back from {path} differ from those written.")
    return reloaded_df


def _compute_fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum, treating '' as null since CSV conflates the two."""
    columns = [
        empty_as_null(name) if dtype == "string" else F.col(name)
        for name, dtype in rows.dtypes
    ]
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    return tuple(rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first())


def _cast_column(column: Column, dtype: str, strict_times: bool) -> Column:
    if dtype == "timestamp":
        return (
            parse_timestamp_or_fail(column) if strict_times else parse_instant(column)
        )
    if dtype in ("int", "bigint"):
        # Tools without nullable integers write 12 as 12.0.
        column = F.regexp_replace(column, r"\.0*\z", "")
    return column.try_cast(dtype)


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no``, with the file split index in the upper bits and the row index within its task in the lower."""
    split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    # Materialize the splits so that Spark knows their size and broadcasts them only if they are small enough.
    splits = scratch_table(
        with_row_number(
            df.select(split.alias("_split")).distinct(), [], ["_split"], "_split_no"
        )
    )
    indexed_df = df.withColumns(
        {"_split": split, "_row": F.monotonically_increasing_id()}
    )
    joined_df = skew_join(indexed_df, splits, "_split", "left")
    return joined_df.withColumn(
        "line_no",
        F.expr(f"(_split_no - 1) * {_ROWS_PER_TASK} + _row % {_ROWS_PER_TASK}"),
    )

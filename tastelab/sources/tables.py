"""Read and write named tables. Table ``t`` is stored as the file or folder ``t.parquet``, ``t.csv`` or ``t.json``."""

from pyspark.sql import DataFrame, SparkSession

from tastelab.schemas import TABLE_SCHEMAS, to_ddl
from tastelab.sources.csv_files import (
    read_csv_with_inferred_schema,
    read_csv,
    write_csv,
)
from tastelab.sources.storage import exists

FORMATS = ("parquet", "csv", "json")
# A log's IDs quickly exceed the default 1 MB dictionary page size, after which Parquet falls back to plain encoding.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20}


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in the folder in any supported format."""
    return any(exists(spark, f"{folder}/{name}.{fmt}") for fmt in FORMATS)


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table's path. Raise if it is missing, or exists in multiple formats, as one could be stale."""
    existing_paths = [
        path for fmt in FORMATS if exists(spark, path := f"{folder}/{name}.{fmt}")
    ]
    if not existing_paths:
        raise FileNotFoundError(
            f"Input table '{name}' is missing: {folder} has no {name}.parquet, .csv or .json."
        )
    if len(existing_paths) > 1:
        raise ValueError(
            f"Input table '{name}' is ambiguous: {' and '.join(existing_paths)} both exist."
        )
    return existing_paths[0]


def is_parquet(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table is stored as Parquet, which unlike text formats is cheap to scan repeatedly."""
    return resolve_table_path(spark, folder, name).endswith(".parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, **csv_options: bool
) -> DataFrame:
    """Read a table with its schema from ``TABLE_SCHEMAS``. ``csv_options`` are passed to ``read_csv``."""
    path = resolve_table_path(spark, folder, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, TABLE_SCHEMAS[name], **csv_options)
    return spark.read.load(
        path,
        format=path.rpartition(".")[2],
        schema=to_ddl(TABLE_SCHEMAS[name]),
        timeZone="UTC",
    )


def read_tables(
    spark: SparkSession, folder: str, *names: str, **csv_options: bool
) -> list[DataFrame]:
    """Read multiple tables with their declared schemas, failing fast if any is missing."""
    return [read_table(spark, folder, name, **csv_options) for name in names]


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with an inferred schema, as Parquet or JSON Lines based on its extension, otherwise as CSV."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Dataset {path} does not exist.")
    fmt = path.rstrip("/").rpartition(".")[2]
    return (
        spark.read.load(path, format=fmt)
        if fmt in ("parquet", "json")
        else read_csv_with_inferred_schema(spark, path)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet or JSON table as a streaming file source, using its declared schema."""
    fmt = resolve_table_path(spark, folder, name).rpartition(".")[2]
    if fmt == "csv":
        raise ValueError(
            f"Table '{name}' must be Parquet or JSON lines to be read as a stream."
        )
    reader = (
        spark.readStream.format(fmt)
        .schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("timeZone", "UTC")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces turn the path into a glob, because the file source rejects a plain path to a single file.
    return reader.load(f"{folder}/{{{name}.{fmt}}}")


def write_table(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a Parquet or CSV table in overwrite mode and return the reloaded data."""
    path = f"{folder}/{name}.{file_format}"
    if file_format == "csv":
        write_csv(df, path)
        return read_csv(df.sparkSession, path, dict(df.dtypes))
    if file_format != "parquet":
        raise ValueError(f"Tables are written as parquet or csv, not as {file_format}.")
    df.write.options(**_PARQUET_OPTIONS).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)

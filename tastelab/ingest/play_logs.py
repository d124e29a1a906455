"""Ingestion of CSV play logs exported by other tools. A file with any unparseable timestamp is rejected in full."""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.times import parse_strict_timestamp
from tastelab.operators.joins import skew_join
from tastelab.schemas import PLAY_SCHEMA, to_ddl
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

_REQUIRED_COLUMNS = ("user_id", "played_at", "track_id")


def parse_logs(files: DataFrame) -> DataFrame:
    """Parse each ``file_id``'s CSV ``body`` into records with a 1-based ``row_no`` and the timestamp as ``instant``.

    A well-formed file also yields a row 0 for its header. A file is malformed, and yields no rows, if it is null or
    empty, has an unterminated quote, has a record with more fields than its header, or lacks a required column. Blank
    lines and a byte-order mark are skipped; empty fields and missing trailing fields are null.
    """
    schema = f"file_id {dict(files.dtypes)['file_id']}, row_no bigint, {to_ddl(dict.fromkeys(PLAY_SCHEMA, 'string'))}"
    records = files.select(
        "file_id", F.make_valid_utf8("body").alias("body")
    ).mapInArrow(_parse_csv_files, schema)
    return records.withColumn("instant", parse_strict_timestamp(F.col("played_at")))


def validate_logs(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's ``status``, row counts, first unparseable timestamp and, if loaded, its time range."""
    is_unparseable = "played_at IS NOT NULL AND instant IS NULL"
    file_stats = records.groupBy("file_id").agg(
        F.max("row_no").alias("n_rows"),
        F.expr("count_if(row_no > 0 AND played_at IS NULL) AS n_no_time"),
        F.expr(f"count_if({is_unparseable}) AS n_unreadable"),
        F.expr(f"min(if({is_unparseable}, (row_no, played_at), NULL)) AS first_bad"),
        F.min("instant").alias("earliest"),
        F.max("instant").alias("latest"),
    )
    return files.join(file_stats, "file_id", "left").selectExpr(
        "file_id",
        "CASE WHEN n_rows IS NULL THEN 'malformed' WHEN n_unreadable > 0 THEN 'refused' ELSE 'loaded' END AS status",
        "n_rows",
        "n_no_time",
        "n_unreadable",
        "first_bad.row_no AS first_bad_row",
        "first_bad.played_at AS first_bad_value",
        "if(n_unreadable = 0, earliest, NULL) AS min_played_at",
        "if(n_unreadable = 0, latest, NULL) AS max_played_at",
    )


def accepted_listens(records: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return all records from files with status 'loaded', as listens."""
    loaded = skew_join(
        records.filter("row_no > 0"),
        statuses.filter("status = 'loaded'").select("file_id"),
        "file_id",
    )
    return loaded.withColumn("played_at", F.col("instant")).select(*PLAY_SCHEMA)


def _parse_csv_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for file_id, body in zip(batch["file_id"], batch["body"], strict=True):
            lines = io.StringIO((body.as_py() or "").removeprefix("\ufeff"), newline="")
            try:
                header, *records = list(
                    filter(None, csv.reader(lines, strict=True))
                ) or [[]]
            except csv.Error:
                continue
            if not set(_REQUIRED_COLUMNS) <= set(header) or any(
                len(record) > len(header) for record in records
            ):
                continue
            rows = [
                {},
                *(dict(zip(header, record, strict=False)) for record in records),
            ]
            fields = {
                name: pa.array([row.get(name) or None for row in rows], pa.string())
                for name in PLAY_SCHEMA
            }
            yield pa.record_batch(
                {
                    "file_id": pa.repeat(file_id, len(rows)),
                    "row_no": range(len(rows)),
                    **fields,
                }
            )

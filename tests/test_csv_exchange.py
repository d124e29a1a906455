"""Tests for CSV interoperability with other tools. All files are synthetic, and some are deliberately malformed."""

import pytest

from tastelab.plans import maintenance
from tastelab.sources.csv_files import read_csv_with_inferred_schema, read_csv
from tastelab.sources.tables import read_table
from tests.support import utc_timestamp, configured, append_rows, read_text, rows_of

HEADER = "user_id,played_at,track_id\n"


def test_line_numbers_are_unique_across_folders_and_splits(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "part-0.csv").write_text(
            "n\n" + "".join(f"{day}{n:03}\n" for n in range(400))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert (
            read_csv(
                spark, str(tmp_path), {"n": "int"}, multi_line=False
            ).rdd.getNumPartitions()
            > 2
        )
        rows = rows_of(
            read_csv(
                spark,
                str(tmp_path),
                {"line_no": "bigint", "n": "int"},
                multi_line=False,
            )
        )
    assert len(dict(rows)) == 800 and [n for _, n in rows] == sorted(n for _, n in rows)


@pytest.mark.parametrize(
    ("last_name", "is_split"),
    [('a ""b"", c' * 5_000, True), ("two\nlines", False)],
    ids=["quotes", "line break"],
)
def test_inferred_schema_read_splits_file_unless_a_field_is_multiline(
    spark, tmp_path, last_name, is_split
):
    unquoted_lines = "".join(f"{n},x\n" for n in range(9_000))
    (tmp_path / "names.csv").write_text(f'n,name\n{unquoted_lines}9000,"{last_name}"\n')
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        df = read_csv_with_inferred_schema(spark, str(tmp_path))
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert rows_of(df) == [
            *((n, "x") for n in range(9_000)),
            (9_000, last_name.replace('""', '"')),
        ]


def test_strict_times_raises_on_unparseable_timestamp_but_allows_null(spark, tmp_path):
    (tmp_path / "good.csv").write_text(HEADER + "a,,t\na,2024-01-02 03:04:05,t\n")
    (tmp_path / "bad.csv").write_text(HEADER + "a,02/01/2024,t\n")
    valid_path = f"{tmp_path}/good.csv"
    invalid_path = f"{tmp_path}/bad.csv"
    schema = {"played_at": "timestamp"}
    assert rows_of(read_csv(spark, valid_path, schema, strict_times=True)) == [
        (None,),
        (utc_timestamp("2024-01-02 03:04:05"),),
    ]
    assert rows_of(read_csv(spark, invalid_path, schema)) == [(None,)]
    with pytest.raises(Exception, match="Unreadable time '02/01/2024'"):
        read_csv(spark, invalid_path, schema, strict_times=True).collect()


def test_play_logs_are_loaded_or_rejected_per_file(spark, tmp_path):
    bodies = [
        '\ufefftrack_id,user_id,played_at\r\n"t,\n1",007,2024-01-01T01:00:00.5+01:00\r\n\r\nt,b\r\nt,c,""',
        HEADER
        + "a,2024-01-01 00:00:00,t\na,2024-02-30 00:00:00,t\na,2024-01-01 00:00,t\na, 2024-01-01 00:00:00,t\n",
        HEADER,
        *(
            None,
            "",
            HEADER + 'a,"cut',
            HEADER + "a,,t,extra\n",
            "user_id,track_id\na,t\n",
        ),
    ]
    files = [
        {"file_id": file_id, "export_name": "play_log", "body": body}
        for file_id, body in enumerate(bodies)
    ]
    input_dir = append_rows(
        tmp_path,
        "csv_files",
        [*files, {"file_id": 99, "export_name": "other", "body": HEADER}],
    )
    output_dir = str(tmp_path / "out")
    played_at = utc_timestamp("2024-01-01 00:00:00.5")
    assert rows_of(maintenance.import_play_logs(spark, input_dir, output_dir)) == [
        (0, "loaded", 3, 2, 0, None, None, played_at, played_at),
        (1, "refused", 4, 0, 3, 2, "2024-02-30 00:00:00", None, None),
        (2, "loaded", 0, 0, 0, None, None, None, None),
        *((file_id, "malformed", *[None] * 7) for file_id in range(3, 8)),
    ]
    (tmp_path / "late.csv").write_text(bodies[1])
    with pytest.raises(
        ValueError, match=r"late.csv, record 2: unreadable time '2024-02-30"
    ):
        maintenance.import_play_logs(
            spark, f"{tmp_path}/late.csv", output_dir, stop_on_error=True
        )
    stored_rows = rows_of(
        read_table(spark, output_dir, "listens"), "user_id", "played_at", "track_id"
    )
    assert stored_rows == [
        ("007", played_at, "t,\n1"),
        ("b", None, "t"),
        ("c", None, "t"),
    ]

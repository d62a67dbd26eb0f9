"""Tests for recurring loads (file tailing and scheduled loads), including crash recovery. All data is synthetic."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from salesmill.cli import main
from salesmill.jobs import recurring
from salesmill.schema import FILE_OFFSETS, UNREADABLE_LINES
from salesmill.sources.files import Folder
from salesmill.sources.growing_files import read_complete_lines
from salesmill.sources.progress import LoadProgress
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import create_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    CSV_HEADER,
    DEFAULT_TIMESTAMP,
    make_csv_line,
    make_file_lines,
    create_lines_df,
)
from tests.stops import SimulatedCrash, stop_at

LEDGER_COLUMNS = ("committed_offset", "lines_taken", "rows_added", "revenue_added")


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing 100%"
    folder.mkdir()
    return folder


@pytest.fixture
def store(spark, tmp_path) -> SalesStore:
    return SalesStore(spark, str(tmp_path / "store"))


@pytest.fixture
def progress(store, tmp_path) -> LoadProgress:
    return LoadProgress(store, str(tmp_path / "progress"))


@pytest.fixture
def follow(spark, landing, store, progress):
    return lambda: recurring.follow_growing_files(
        spark, str(landing), store.root.path, progress.root.path
    )


def read_order_ids(store: SalesStore) -> list[str]:
    return sorted(order_id for order_id, in collect_rows(store.read(), "order_id"))


@pytest.mark.parametrize("range_bytes", [1, 7, 2**20])
def test_read_complete_lines_is_independent_of_split_size(spark, landing, range_bytes):
    long_line = b"x" * (70_000 if range_bytes > 1 else 70)
    file = landing / "a.csv"
    file.write_bytes(
        b"taken\n\n\xc3\xa9\r\na\rb\r\r\n\xff\n" + long_line + b"\nhalf \xc3"
    )
    offsets_df = create_dataframe(
        spark, [(file.as_uri().replace("file://", "file:"), 6)], FILE_OFFSETS
    )
    lines_df = read_complete_lines(str(landing), offsets_df, range_bytes)
    expected = [
        (6, "", 7),
        (7, "é", 11),
        (11, "a\rb\r", 17),
        (17, "�", 19),
        (19, long_line.decode(), 20 + len(long_line)),
    ]
    assert (
        sorted(collect_rows(lines_df, "byte_offset", "line", "next_offset")) == expected
    )


def test_growing_file_resumes_from_committed_offset(landing, store, progress, follow):
    file = landing / "a.csv"
    initial_bytes = f"{CSV_HEADER}\r\n{make_csv_line()}\n".encode()
    appended_bytes = f'{make_csv_line(order_id="É2")}\r\n"open\n\n{make_csv_line(order_id="A3")}\n'.encode()
    file.write_bytes(initial_bytes[:9])
    assert follow().isEmpty()

    file.write_bytes(initial_bytes + appended_bytes[:1])
    assert collect_rows(follow(), *LEDGER_COLUMNS) == [(len(initial_bytes), 2, 1, 10.0)]
    initial_files = set(Path(store.root.path).glob("month=*/*/*.parquet"))

    # Corrupt the committed bytes to verify that they are never reread.
    file.write_bytes(b"?" * len(initial_bytes) + appended_bytes)
    assert collect_rows(follow(), *LEDGER_COLUMNS) == [
        (len(initial_bytes + appended_bytes), 4, 2, 20.0)
    ]
    assert collect_rows(follow(), *LEDGER_COLUMNS) == [
        (len(initial_bytes + appended_bytes), 0, 0, 0.0)
    ]
    assert read_order_ids(store) == ["A1", "A3", "É2"]
    assert initial_files < set(Path(store.root.path).glob("month=*/*/*.parquet"))
    quarantined_lines = collect_rows(
        progress.history("set_aside", UNREADABLE_LINES), "byte_offset", "line"
    )
    assert quarantined_lines == [
        (len(initial_bytes) + appended_bytes.index(b'"open'), '"open')
    ]


@pytest.mark.parametrize("owner, step", [(SalesStore, "append"), (Folder, "move_into")])
def test_rows_are_loaded_exactly_once_after_crash(landing, store, follow, owner, step):
    (landing / "a.csv").write_text(f"{CSV_HEADER}\n{make_csv_line()}\n")
    with stop_at(owner, step), pytest.raises(SimulatedCrash):
        follow()
    (landing / "a.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line()}\n{make_csv_line(order_id='A2')}\n"
    )
    follow()
    assert read_order_ids(store) == ["A1", "A2"]


def test_loads_only_accepted_files_and_recovers_from_crash_before_report_refresh(
    spark, tmp_path, store, progress
):
    good_file_lines = (
        CSV_HEADER,
        make_csv_line(order_id="old"),
        make_csv_line(),
        make_csv_line(discount_percent="15"),
        '"open',
    )
    lines_df = create_lines_df(
        spark,
        make_file_lines("good", *good_file_lines),
        make_file_lines(
            "again", *good_file_lines, arrived=DEFAULT_TIMESTAMP + timedelta(hours=1)
        ),
        make_file_lines("bad", CSV_HEADER, make_csv_line(unit_price="Rs 4")),
        make_file_lines("bare", CSV_HEADER),
    )
    offsets_df = create_dataframe(
        spark, [("good", len(CSV_HEADER) + 2), ("bad", 1)], FILE_OFFSETS
    )
    tables = ReportTables(spark, str(tmp_path / "tables"))
    paths = (store.root.path, progress.root.path, tables.root.path)
    with stop_at(recurring, "refresh_reports"), pytest.raises(SimulatedCrash):
        recurring.scheduled_load(spark, lines_df, *paths, offsets_df)

    ledger_schema = "file_name string, status string, new_rows bigint, rows_added bigint, revenue_added double"
    unchanged_entries = [
        ("again", "duplicate", 3, 0, 0.0),
        ("bad", "held", 1, 0, 0.0),
        ("bare", "empty", 0, 0, 0.0),
    ]
    assert_same_rows(
        progress.latest("ledger", ledger_schema),
        [("good", "accepted", 2, 1, 10.0), *unchanged_entries],
    )
    assert_same_rows(
        recurring.scheduled_load(spark, lines_df, *paths),
        [("good", "accepted", 0, 0, 0.0), *unchanged_entries],
    )

    assert read_order_ids(store) == ["A1"]
    assert collect_rows(
        tables.read("monthly_sales_summary"), "month", "total_revenue"
    ) == [("2025-01", 10.0)]
    last_line_offset = make_file_lines("good", *good_file_lines)[-1][1]
    assert_same_rows(
        progress.latest("offsets", FILE_OFFSETS),
        [("good", last_line_offset + 1), ("bad", 1)],
    )
    assert dict(
        collect_rows(progress.latest("refused", "file_name string, reason string"))
    ) == {
        "again": "same lines as good",
        "bad": "of 1 rows, 0 have a bad discount, 1 a bad price, 0 a bad date",
    }
    assert ("good", last_line_offset) in collect_rows(
        progress.history("set_aside", UNREADABLE_LINES), "file_name", "byte_offset"
    )


def test_scheduled_load_command_resumes_after_load_command(
    tmp_path, landing, store, capsys
):
    common_args = ["--csv", str(landing), "--store", store.root.path]
    (landing / "a.csv").write_text(f"{CSV_HEADER}\n{make_csv_line()}\n")
    main(["load", *common_args])
    (landing / "b.csv").write_text(f"{CSV_HEADER}\n{make_csv_line(order_id='A2')}\n")
    main(
        [
            "scheduled-load",
            *common_args,
            "--progress",
            f"{tmp_path}/progress",
            "--tables",
            f"{tmp_path}/tables",
        ]
    )
    assert "accepted" in capsys.readouterr().out
    assert read_order_ids(store) == ["A1", "A2"]


def test_scheduled_load_reads_only_new_and_modified_files(
    spark, tmp_path, landing, store, progress
):
    def run_load() -> dict:
        ledger_df = recurring.scheduled_load(
            spark, str(landing), store.root.path, progress.root.path, str(tables_dir)
        )
        return {
            name.rpartition("/")[2]: tuple(values)
            for name, *values in ledger_df.collect()
        }

    tables_dir = tmp_path / "tables"
    valid_csv = f"{CSV_HEADER}\n{make_csv_line()}\n"
    contents = {
        "good": valid_csv,
        "bad": f"{CSV_HEADER}\n{make_csv_line(order_id='B', unit_price='?')}\n",
        "half": valid_csv[:-3],
    }
    for name, content in contents.items():
        (landing / name).write_text(content)
    pending_entries = {"bad": ("held", 1, 0, 0.0), "half": ("unfinished", 0, 0, 0.0)}
    assert run_load() == pending_entries | {"good": ("accepted", 1, 1, 10.0)}

    # Corrupt the already validated files, preserving size and mtime, to verify that they are not reread.
    for file in (landing / "good", landing / "bad"):
        original_stat = file.stat()
        file.write_text("\n" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    (landing / "half").write_text(valid_csv.replace("\n", "\r\n"), newline="")
    os.utime(landing / "half", (1, 1))
    report_files = set(tables_dir.rglob("*.parquet"))
    assert run_load() == pending_entries | {
        "good": ("accepted", 0, 0, 0.0),
        "half": ("duplicate", 1, 0, 0.0),
    }
    assert report_files == set(tables_dir.rglob("*.parquet"))

    (landing / "bad").write_text(f"{CSV_HEADER}\n{make_csv_line(order_id='B')}\n")
    assert run_load()["bad"] == ("accepted", 1, 1, 10.0)
    assert read_order_ids(store) == ["A1", "B"]
    assert collect_rows(
        ReportTables(spark, str(tables_dir)).read("monthly_sales_summary"),
        "total_revenue",
    ) == [(20.0,)]

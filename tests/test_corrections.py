"""Tests for file retraction and quarantine replay, including crash recovery. All sales data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from salesmill.cli import main
from salesmill.functions.numbers import percentage_as_fraction
from salesmill.jobs import corrections, ingest, maintenance
from salesmill.operators.cleaning import clean_sales
from salesmill.sources.files import Folder
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import create_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    CSV_HEADER,
    make_csv_line,
    make_file_lines,
    create_lines_df,
    make_raw_row,
    create_raw_df,
    make_sale_row,
    create_sales_df,
)
from tests.stops import SimulatedCrash, stop_at

DEFAULT_SALE = make_sale_row(quantity=2, discount_percent=0.5)


@pytest.fixture
def store(spark, tmp_path) -> SalesStore:
    store = SalesStore(spark, str(tmp_path / "store"))
    store.overwrite(
        create_sales_df(
            spark,
            DEFAULT_SALE,
            make_sale_row(order_id="old"),
            make_sale_row(region="east"),
        )
    )
    return store


@pytest.fixture
def tables(spark, tmp_path) -> ReportTables:
    return ReportTables(spark, str(tmp_path / "tables"))


def list_data_files(store: SalesStore, region: str = "*") -> set[Path]:
    return set(Path(store.root.path).glob(f"month=*/region={region}/*.parquet"))


def get_reported_revenue(tables: ReportTables) -> float:
    return sum(
        revenue
        for revenue, in collect_rows(
            tables.read("region_wise_performance"), "total_revenue"
        )
    )


def load_two_files(spark, store: SalesStore) -> None:
    bad_file_lines = make_file_lines(
        "bad", CSV_HEADER, make_csv_line(), make_csv_line(), make_csv_line(region="W")
    )
    ingest.incremental_load(
        create_lines_df(
            spark, bad_file_lines, make_file_lines("good", CSV_HEADER, make_csv_line())
        ),
        store,
    )


def test_retraction_removes_only_the_files_rows_after_partition_rewrites(
    spark, tmp_path, store, tables
):
    load_two_files(spark, store)
    maintenance.compact_store(store)
    updated_row = make_sale_row(order_id="old", quantity=3)
    maintenance.upsert_orders(
        store, create_sales_df(spark, updated_row), str(tmp_path / "aside")
    )
    unaffected_files = list_data_files(store, "east")

    changes_df = corrections.retract_files(
        spark, ["bad", "bad", "never loaded"], store.root.path, tables.root.path
    )
    assert_same_rows(
        changes_df.drop("month"),
        [("north", 3, 2, 20.0), ("west", 0, 1, 10.0), ("east", 1, 0, 0.0)],
    )
    assert_same_rows(
        store.read(),
        [DEFAULT_SALE, DEFAULT_SALE, updated_row, make_sale_row(region="east")],
    )
    assert (
        unaffected_files == list_data_files(store, "east")
        and get_reported_revenue(tables) == 60.0
    )

    files_before_rerun = set(tmp_path.rglob("*.parquet"))
    corrections.retract_files(spark, ["bad"], store.root.path, tables.root.path)
    assert files_before_rerun == set(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize(
    "stop", [(SalesStore, "_publish"), (corrections, "refresh_reports")]
)
def test_retraction_recovers_after_load_and_retraction_crashes(
    spark, store, tables, stop
):
    with stop_at(Folder, "move_into"), pytest.raises(SimulatedCrash):
        load_two_files(spark, store)
    command = [
        "retract",
        "--files",
        "bad",
        "--store",
        store.root.path,
        "--tables",
        tables.root.path,
    ]
    with stop_at(*stop), pytest.raises(SimulatedCrash):
        main(command)
    main(command)
    assert_same_rows(
        store.read(),
        [
            DEFAULT_SALE,
            DEFAULT_SALE,
            make_sale_row(order_id="old"),
            make_sale_row(region="east"),
        ],
    )
    assert get_reported_revenue(tables) == 40.0


def test_percentage_as_fraction_parses_only_valid_percentages(spark):
    expected_fractions = {
        "15%": 0.15,
        " 12.5 %": 0.125,
        "0%": 0.0,
        "1e2%": 1.0,
        "3": 0.03,
        " 100.0 ": 1.0,
        "2e1": 0.2,
    }
    invalid_inputs = [
        None,
        "",
        "%",
        "15%%",
        "15% ",
        "15%\n",
        "%15",
        "-1%",
        "101%",
        "2",
        "12.5",
        "101",
        "NaN%",
    ]
    input_df = create_dataframe(
        spark, zip([*expected_fractions, *invalid_inputs]), "text string"
    )
    fractions_df = input_df.select("text", percentage_as_fraction(col("text")))
    assert dict(fractions_df.collect()) == expected_fractions | dict.fromkeys(
        invalid_inputs
    )


@pytest.mark.parametrize(
    "stop", [None, (Folder, "mark", 1), (corrections, "replace_table", 2)]
)
def test_replay_stores_or_quarantines_each_row_exactly_once(
    spark, tmp_path, store, tables, stop
):
    unrepairable_rows = [
        make_raw_row(discount_percent=text, product_name=" As Typed ")
        for text in ("2", "NA")
    ]
    raw_rows = [
        *2 * [make_raw_row(discount_percent="25%")],
        make_raw_row(discount_percent="50", sale_date="?"),
        *unrepairable_rows,
    ]
    quarantine_path = str(tmp_path / "quarantine")
    initial_files = list_data_files(store)
    initial_rows = collect_rows(store.read())
    ingest.quarantine_rejected_rows(create_raw_df(spark, *raw_rows), quarantine_path)

    if stop:
        with stop_at(*stop), pytest.raises(SimulatedCrash):
            corrections.replay_rejected_rows(
                spark, quarantine_path, store.root.path, tables.root.path
            )
    else:
        summary_df = corrections.replay_rejected_rows(
            spark, quarantine_path, store.root.path, tables.root.path
        )
        expected_replayed = [
            ("2025-01", "not_a_number", 2, 4, 30.0, 0),
            ("unknown", "above_one", 1, 2, 10.0, 0),
        ]
        assert_same_rows(
            summary_df,
            expected_replayed
            + [
                ("2025-01", reason, 0, 0, 0.0, 1) for reason in ("above_one", "missing")
            ],
        )
    main(
        [
            "replay",
            "--quarantine",
            quarantine_path,
            "--store",
            store.root.path,
            "--tables",
            tables.root.path,
        ]
    )

    repaired_df = create_raw_df(
        spark, *2 * [make_raw_row(discount_percent="0.25")], make_raw_row(sale_date="?")
    )
    assert_same_rows(
        store.read(), initial_rows + collect_rows(clean_sales(repaired_df))
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).drop("reason"), unrepairable_rows
    )
    assert (
        initial_files < list_data_files(store) and get_reported_revenue(tables) == 70.0
    )

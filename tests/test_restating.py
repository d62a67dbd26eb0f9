"""Tests for jobs that rewrite stored values: data retention and name standardization. All data is synthetic."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmill.cli import main
from salesmill.jobs import ingest
from salesmill.jobs.retention import expire_customer_data
from salesmill.jobs.standardize import standardize_store
from salesmill.operators.reports import customer_order_summary
from salesmill.schema import GUEST_EMAIL
from salesmill.sources import store as store_module
from salesmill.sources.files import Folder
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    CSV_HEADER,
    make_file_lines,
    create_lines_df,
    make_sale_row,
    create_sales_df,
)
from tests.stops import SimulatedCrash, stop_at

CUTOFF_DATE = date(2024, 1, 1)
BEFORE = datetime(2023, 12, 31, 23, 59, 59)
ON_CUTOFF = datetime(2024, 1, 1)
INACTIVE_CUSTOMER_PURCHASES = [
    ("éva@example.org", BEFORE),
    ("éva@example.org", BEFORE),
    ("\xa0ÉVA@example.org", None),
]
RETAINED_PURCHASES = [
    ("ivo@example.org", BEFORE),
    ("IVO@example.org ", ON_CUTOFF),
    ("undated@example.org", None),
    (GUEST_EMAIL, BEFORE),
]
PURCHASES_AFTER_ERASURE = [
    (GUEST_EMAIL, sale_date) for _, sale_date in INACTIVE_CUSTOMER_PURCHASES
] + RETAINED_PURCHASES


def make_sale_rows(purchases) -> list[tuple]:
    return [
        make_sale_row(customer_email=email, sale_date=sale_date)
        for email, sale_date in purchases
    ]


def read_all_parquet_text(folder: Path) -> str:
    """Return the contents of all Parquet files under a folder, including hidden ones, as lowercase text."""
    return "".join(
        str(pq.ParquetFile(file).read().to_pylist())
        for file in folder.rglob("*.parquet")
    ).lower()


@pytest.fixture
def store(spark, tmp_path) -> SalesStore:
    store = SalesStore(spark, str(tmp_path / "store"))
    store.overwrite(
        create_sales_df(
            spark, *make_sale_rows(INACTIVE_CUSTOMER_PURCHASES + RETAINED_PURCHASES)
        )
    )
    return store


@pytest.fixture
def tables(spark, tmp_path) -> ReportTables:
    return ReportTables(spark, str(tmp_path / "tables"))


@pytest.fixture
def expire(spark, store, tables):
    tables.replace("customer_order_summary", customer_order_summary(store.read()))
    return lambda: expire_customer_data(
        spark, store.root.path, tables.root.path, CUTOFF_DATE
    )


def test_inactive_customer_erasure_covers_email_variants_and_undated_rows(
    tmp_path, store, expire
):
    unaffected_files = set(tmp_path.glob("store/month=2024-01/*/*.parquet"))
    assert_same_rows(expire(), [("2023-12", "north", 2, 1), ("unknown", "north", 1, 1)])
    assert_same_rows(store.read(), make_sale_rows(PURCHASES_AFTER_ERASURE))
    assert unaffected_files == set(tmp_path.glob("store/month=2024-01/*/*.parquet"))
    assert "éva" not in read_all_parquet_text(tmp_path)
    assert expire().isEmpty()


@pytest.mark.parametrize(
    "owner, step",
    [(Folder, "mark"), (SalesStore, "_publish"), (ReportTables, "replace")],
)
def test_interrupted_erasure_completes_on_rerun(
    tmp_path, store, tables, expire, owner, step
):
    with stop_at(owner, step), pytest.raises(SimulatedCrash):
        expire()
    main(
        [
            "expire",
            "--store",
            store.root.path,
            "--tables",
            tables.root.path,
            "--cutoff",
            str(CUTOFF_DATE),
        ]
    )
    assert_same_rows(store.read(), make_sale_rows(PURCHASES_AFTER_ERASURE))
    assert_same_rows(
        tables.read("customer_order_summary"), customer_order_summary(store.read())
    )
    assert "éva" not in read_all_parquet_text(tmp_path)


def test_erases_emails_from_orphaned_files_and_quarantined_lines(
    spark, tmp_path, store, expire
):
    malformed_line = '"open,Éva@example.org,xéva@example.net,ivo@example.org'
    ingest.incremental_load(
        create_lines_df(spark, make_file_lines("a.csv", CSV_HEADER, malformed_line)),
        store,
    )
    with stop_at(Folder, "mark"), pytest.raises(SimulatedCrash):
        store.append(store.read(), "never counted")
    with stop_at(SalesStore, "_publish"), pytest.raises(SimulatedCrash):
        store.replace_partitions(store.partitions(), store.read())
    # Simulate a partially written file left by a failed task.
    partial_file = tmp_path / "store" / ".spark-staging-1" / "torn.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes("PAR1 éva@example.org and no more".encode())

    # Simulate a crash after the original lines are deleted but before the masked lines are written.
    with stop_at(store_module, "replace_table"), pytest.raises(SimulatedCrash):
        expire()
    shutil.rmtree(next(tmp_path.glob("store/_loads/increment-*/set_aside")))
    expire()
    assert b"@example.org" not in partial_file.read_bytes()
    assert_same_rows(store.read(), make_sale_rows(PURCHASES_AFTER_ERASURE))
    assert "éva@example.org" not in read_all_parquet_text(tmp_path)
    masked_line = f'"open,{GUEST_EMAIL},xéva@example.net,ivo@example.org'
    assert collect_rows(ingest.read_unreadable_lines(store), "line") == [(masked_line,)]


def test_standardizes_names_categories_and_fallback_labels(
    spark, tmp_path, store, tables
):
    wok_fields = {"product_name": "steel wok pro"}
    store.overwrite(
        create_sales_df(
            spark,
            *2 * [make_sale_row(**wok_fields)],
            make_sale_row(**wok_fields, category="kitchn"),
            make_sale_row(product_name="steel wok pr"),
            make_sale_row(
                product_name="nan",
                category="nan",
                sale_date=None,
                month="NaT",
                discount_percent=None,
            ),
        )
    )
    target = SalesStore(spark, str(tmp_path / "store 2"))
    target.overwrite(create_sales_df(spark, make_sale_row(region="stale")))

    changes_df = standardize_store(store.read(), target, tables)
    assert_same_rows(
        changes_df,
        [
            ("2025-01", "kitchen", 4, 1, 1, 1, 40.0),
            ("unknown", "unknown", 1, 1, 1, 1, None),
        ],
    )
    unknown_product_row = make_sale_row(
        product_name="unknown",
        category="unknown",
        sale_date=None,
        discount_percent=None,
    )
    assert_same_rows(
        target.read(), [*4 * [make_sale_row(**wok_fields)], unknown_product_row]
    )
    assert collect_rows(tables.read("top_products"))[0] == ("steel wok pro", 4, 40.0)

    with pytest.raises(ValueError, match="another folder"):
        main(
            [
                "standardize",
                "--store",
                target.root.path,
                "--output",
                target.root.path,
                "--tables",
                tables.root.path,
            ]
        )

"""End-to-end CLI tests that run commands in sequence on the same directories, as a user would."""

import shutil

import pytest
from pyspark.sql import functions as F

from salesmill.cli import main
from salesmill.jobs.analytics import create_analytics
from salesmill.operators.cleaning import clean_sales
from salesmill.queries.reports_sql import DASHBOARD_FEED, TOP_PRODUCTS
from salesmill.sources.csv_files import read_csv
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import stored_sales
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    run_command("generate --csv ~/csv --rows 60 --seed 3 --as-of 2025-12-31")
    return run_command


def test_batch_workflow(spark, tmp_path, run):
    expected = clean_sales(read_csv(spark, f"{tmp_path}/csv"))
    store = SalesStore(spark, f"{tmp_path}/store")
    for command in ("etl --tables ~/tables --policy clip", "etl --tables ~/tables"):
        assert "total_revenue" in run(f"{command} --csv ~/csv --store ~/store")
    run("reload --csv ~/csv --store ~/store --months unknown 2025-01")
    run("upsert --csv ~/csv --store ~/store --set-aside ~/aside")
    assert_same_rows(store.read(), expected)

    for _ in range(2):
        run("load --csv ~/csv --store ~/store")
    run("compact --store ~/store")
    assert_same_rows(store.read(), expected.union(expected))
    assert store.folder_totals().agg(F.max("files")).first()[0] == 1

    assert "discount_effectiveness" in run("reports --store ~/store --tables ~/tables")
    assert "top_customers" in run("dashboard --tables ~/tables --output ~/feed")
    assert "revenue_formula" in run("validate --store ~/store")
    assert run("preview --store ~/store").count("|ORD") == 5


def test_quarantine_and_audit_commands(spark, tmp_path, run):
    raw_df = read_csv(spark, f"{tmp_path}/csv")
    assert "above_one" in run("quarantine --csv ~/csv --output ~/rejects")
    assert (
        spark.read.parquet(f"{tmp_path}/rejects").count()
        == raw_df.count() - clean_sales(raw_df).count()
    )

    original = min((tmp_path / "csv").glob("*.csv"))
    shutil.copyfile(original, tmp_path / "csv" / "sent again.csv")
    run("audit --csv ~/csv --output ~/audit")
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert audit_df.count() == len(list((tmp_path / "csv").glob("*.csv")))
    ((reported_original,),) = collect_rows(audit_df.dropna(), "original_file")
    assert reported_original.endswith(original.name)


def test_streaming_workflow(spark, tmp_path, run):
    expected = clean_sales(read_csv(spark, f"{tmp_path}/csv"), "lenient")
    run("produce --csv ~/csv --topic ~/topic --progress ~/producer")
    run("consume --topic ~/topic --store ~/store --progress ~/consumers")
    run(
        "consume --topic ~/topic --store ~/store --progress ~/consumers --group latecomer --start-at now"
    )
    assert_same_rows(SalesStore(spark, f"{tmp_path}/store").read(), expected)

    consumer_args = "--topic ~/topic --progress ~/consumers"
    run(f"live --table monthly_summary --output ~/months {consumer_args}")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/months").select("month"),
        expected.select("month").distinct(),
    )
    assert "usual_price" in run(
        f"price-alerts --store ~/store --output ~/alerts {consumer_args}"
    )

    run(
        "stream-etl --csv ~/csv --topic ~/topic2 --progress ~/progress --store ~/store2 --tables ~/tables"
    )
    assert_same_rows(SalesStore(spark, f"{tmp_path}/store2").read(), expected)


def test_dashboard_feed_includes_all_rows_of_all_eight_panels(spark, tmp_path, dataset):
    create_analytics(
        stored_sales(spark, dataset("sf0.01")),
        ReportTables(spark, str(tmp_path / "tables")),
    )
    main(
        [
            "dashboard",
            "--tables",
            str(tmp_path / "tables"),
            "--output",
            str(tmp_path / "feed"),
        ]
    )
    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    assert feed_df.select("panel").distinct().count() == 8
    assert_matches_sql(feed_df, dataset("sf0.01"), DASHBOARD_FEED)


def test_runs_query_by_name(spark, tmp_path, dataset):
    main(
        [
            "query",
            "--name",
            "top_products",
            "--data",
            dataset("sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), dataset("sf0.001"), TOP_PRODUCTS
    )

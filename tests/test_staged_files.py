"""Test that staging preserves the records and offsets of files only Spark can read. All data is synthetic."""

import gzip
import random
from codecs import BOM_UTF8

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import substring_index

from salesmill.jobs import ingest
from salesmill.schema import RAW_COLUMNS
from salesmill.sources.csv_files import read_csv
from salesmill.sources.file_ranges import list_files
from salesmill.sources.staging import ChunkedFile, with_locations
from salesmill.sources.store import SalesStore
from salesmill.sources.text_files import CsvFiles
from tests.compare import assert_same_rows, collect_rows
from tests.rows import CSV_HEADER, make_csv_line, make_raw_row, create_raw_df


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def mounted(landing, settings):
    """Return a ViewFS URI for the landing folder that only Spark's Hadoop client can resolve."""
    settings("fs.viewfs.impl.disable.cache", "true")
    settings("fs.viewfs.mounttable.exports.link./shop", landing.parent.as_uri())
    return "viewfs://exports/shop/landing"


def records(files: CsvFiles) -> list[tuple]:
    return collect_rows(
        files.lines.select(
            substring_index("file_name", "/", -1), "byte_offset", "line", "next_offset"
        )
    )


def test_staged_copies_preserve_records_and_offsets(spark, landing, mounted, settings):
    settings("spark.sql.files.maxPartitionBytes", "90")
    settings("spark.sql.files.maxPartitionNum", "8")
    rng = random.Random(4)
    for i, (bom, suffix) in enumerate(
        (bom, suffix) for bom in (b"", BOM_UTF8) for suffix in (b"x", b"\n", b"\r")
    ):
        # Fuzz input with stray quotes, all three line endings and an invalid UTF-8 byte.
        fuzz_bytes = b"".join(
            rng.choices(
                [b'"', b'"', b",", b"a", "é".encode(), b"\xff", b"\n", b"\r\n", b"\r"],
                k=200,
            )
        )
        (landing / f"día [{i}] 1%.csv").write_bytes(
            bom + b"a,b\n" + fuzz_bytes + suffix
        )
    (landing / "long.csv").write_text(f'a,b\n1,"{"x" * 300}\n{"y" * 300}"\n2,3\n')
    (landing / "packed.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"two\nlines"\n'))
    (landing / "only a mark.csv").write_bytes(BOM_UTF8)
    expected = records(CsvFiles(spark, str(landing)))
    assert len(expected) > 300
    assert_same_rows(records(CsvFiles(spark, mounted)), expected)


def test_staged_chunks_match_source_bytes(spark, tmp_path, landing, mounted, settings):
    settings("spark.sql.files.maxPartitionBytes", "10")
    content = (
        BOM_UTF8
        + b"one\r\n\ntwo\na line longer than two splits\nthree\rfour\nfive\nunended"
    )
    (landing / "lines.csv").write_bytes(content)
    listing_df = list_files(spark, mounted)
    for _ in range(2):
        (staged_file,) = with_locations(
            listing_df, listing_df, (tmp_path / "scratch").as_uri()
        ).collect()
    (chunk_dir,) = (tmp_path / "scratch").iterdir()
    assert len(list(chunk_dir.iterdir())) > 3
    (chunk_dir / "draft-of-a-lost-task").write_bytes(b"half a pi")
    chunked_file = ChunkedFile(staged_file.location, staged_file.length)
    for start in range(len(content)):
        for end in range(start, len(content) + 1):
            assert chunked_file.read_at(end - start, start) == content[start:end]


def test_reads_mix_of_hadoop_compressed_and_uncompressed_files(spark, landing):
    codecs = ("deflate", "lz4", "snappy", "none")
    rows = [
        make_raw_row(order_id=codec, product_name='two\n"lines"') for codec in codecs
    ]
    for codec, row in zip(codecs, rows):
        writer = (
            create_raw_df(spark, row)
            .select(*RAW_COLUMNS)
            .coalesce(1)
            .write.mode("append")
        )
        writer.csv(str(landing), header=True, escape='"', compression=codec)
    assert_same_rows(read_csv(spark, str(landing)), rows)


def test_load_resumes_and_defers_partial_record(spark, tmp_path, landing, mounted):
    store = SalesStore(spark, str(tmp_path / "store"))
    content = (
        BOM_UTF8
        + f"{CSV_HEADER}\r\n{make_csv_line()}\r\n{make_csv_line(order_id='A2')}\r\n".encode()
    )
    for end, expected_offset, expected_ids in (
        (-9, content.index(b"A2"), ["A1"]),
        (None, len(content), ["A1", "A2"]),
    ):
        (landing / "sales.csv").write_bytes(content[:end])
        assert collect_rows(
            ingest.load_landing_folder(mounted, store), "committed_offset"
        ) == [(expected_offset,)]
        assert sorted(collect_rows(store.read(), "order_id")) == list(zip(expected_ids))
    assert collect_rows(
        ingest.load_landing_folder(mounted, store), "committed_offset"
    ) == [(len(content),)]


def test_file_growing_during_staging_is_deferred_or_raises_if_final(
    spark, landing, mounted
):
    for name in ("growing.csv", "resting.csv"):
        (landing / name).write_text("a,b\n")
    unsettled_files_df, final_files_df = (
        list_files(spark, mounted, settle_seconds) for settle_seconds in (3600, 0)
    )
    (landing / "growing.csv").write_text("a,b\n1,2\n")
    assert records(CsvFiles(spark, unsettled_files_df)) == [
        ("resting.csv", 0, "a,b", 4)
    ]
    with pytest.raises(SparkRuntimeException, match="growing.csv has changed"):
        CsvFiles(spark, final_files_df)


def test_inaccessible_scratch_dir_raises(spark, landing, mounted):
    (landing / "sales.csv").write_text(CSV_HEADER)
    listing_df = list_files(spark, mounted)
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        with_locations(listing_df, listing_df, "viewfs://exports/shop/scratch")

"""Tests for CSV ingestion. All records, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from martwright.errors import MissingFilesError, RejectedRecordsError
from martwright.plans.ingest import load_files, summarize_load, quarantine_table_name
from martwright.quality import delivery
from martwright.schema.source import (
    DATABASE_TABLES,
    GEOLOCATION,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
)
from martwright.sources.csv_files import read_records
from martwright.sources.layer import Layer
from tests import brute_force
from tests.marketplace import csv_line
from tests.support import collect_sorted


def write_csv_files(directory: Path, **files: list[str]) -> str:
    for name, records in files.items():
        (directory / f"{name}.csv").write_bytes(
            "\n".join(["any,header", *records]).encode()
        )
    return str(directory)


def test_review_text_is_preserved_across_file_splits(tuned, tmp_path):
    rng = random.Random(1)
    fragments = ['"', '"', ",", "\n", "\n", "\r\n", "\\", " ", "é😀", "texto " * 20]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(150)]
    texts += ["\nsó linhas\n"] * 30 + ["linha\n" * 400, '"a",' * 20_000]
    answered_at = datetime(2018, 1, 2, 3, 4, 5)
    rows = [
        (f"r{index:03}", "o", 5, rng.choice(fragments), text, None, answered_at)
        for index, text in enumerate(texts)
    ]
    header = "\N{BYTE ORDER MARK}" + csv_line(tuple(REVIEWS.columns), quote_all=True)
    records = [csv_line(row, quote_all=rng.random() < 0.3) for row in rows]
    (tmp_path / "order_reviews_1.csv").write_bytes(
        "\r\n".join([header, *records, ""]).encode()
    )

    layer = Layer(tuned({"spark.sql.files.maxPartitionBytes": "1500"}))
    load_files(layer, str(tmp_path), [REVIEWS], strict=True)
    assert collect_sorted(layer[REVIEWS.name]) == rows


def test_unbalanced_quote_affects_only_its_own_record(tuned, tmp_path):
    valid = "r,o,5,,fine,,"
    multiline = 'r,o,5,,"two\nlines",,'
    records = [
        valid,
        'r,o,5,,12" wide,,',
        multiline,
        'r,o,5,,"never closed',
        *[valid] * 20,
    ]
    records += [multiline, 'r,o,5,,wide 12",,', valid, 'r,o,5,,"cut off']
    session = tuned({"spark.sql.files.maxPartitionBytes": "150"})
    records_df = read_records(
        session, write_csv_files(tmp_path, order_reviews=records), [REVIEWS]
    )
    line_numbers = [2, 3, 4, *range(6, 28), 29, 30, 31]
    assert collect_sorted(records_df, "line_no", "record_text") == list(
        zip(line_numbers, records, strict=True)
    )


@pytest.mark.parametrize("sound", ["o,1,card,1,1", '"o","1","card","1","1"'])
def test_records_between_two_unbalanced_quotes_are_loaded(spark, tmp_path, sound):
    malformed = ['o,1,"card,1,1', 'o,1,card",1,1']
    input_dir = write_csv_files(
        tmp_path, order_payments=[malformed[0], *[sound] * 50_000, malformed[1]]
    )
    layer = Layer(spark)
    load_files(layer, input_dir, [PAYMENTS])
    assert layer[PAYMENTS.name].count() == 50_000
    quarantined = collect_sorted(
        layer[quarantine_table_name(PAYMENTS)], "line_no", "record_text"
    )
    assert quarantined == [(2, malformed[0]), (50_003, malformed[1])]


def test_multiline_review_is_not_split_when_its_lines_look_like_records(
    spark, tmp_path
):
    message = "\n".join(["quoting:", *["r,o,5,,fine,,"] * 5000, "end"])
    rows = [
        ("r1", "o", 1, None, message, None, None),
        ("r2", "o", 1, "a\nb", message, None, None),
    ]
    layer = Layer(spark)
    load_files(
        layer,
        write_csv_files(tmp_path, order_reviews=[*map(csv_line, rows)]),
        [REVIEWS],
    )
    assert collect_sorted(layer[REVIEWS.name]) == rows


def test_part_files_are_read_as_a_single_file(spark, tmp_path):
    parts = {"0": "header\na\n", "2": 'b\n"c\n', "10": 'd"\n'}
    (tmp_path / "sellers.csv.parts").mkdir()
    for part_number, text in parts.items():
        (tmp_path / "sellers.csv.parts" / f"piece-{part_number}.txt").write_text(text)
    records_df = read_records(spark, str(tmp_path), [SELLERS])
    assert collect_sorted(records_df, "line_no", "record_text") == [
        (2, "a"),
        (3, "b"),
        (4, '"c\nd"'),
    ]
    assert all(
        name.endswith("/sellers.csv")
        for (name,) in collect_sorted(records_df, "file_name")
    )


def test_error_lists_all_missing_files_and_empty_directories(spark, tmp_path):
    input_dir = write_csv_files(tmp_path, monday=[])
    (tmp_path / "points").mkdir()
    (tmp_path / "points" / "_SUCCESS").touch()
    manifest = {
        PAYMENTS.name: ["monday.csv", "tuesday.csv"],
        GEOLOCATION.name: "points",
    }
    with pytest.raises(MissingFilesError, match="tuesday.csv.*points") as exc_info:
        load_files(Layer(spark), input_dir, [PAYMENTS, GEOLOCATION], manifest)
    assert exc_info.value.missing == {
        PAYMENTS.name: ["tuesday.csv"],
        GEOLOCATION.name: ["points"],
    }


def test_parsing_random_input_matches_sequential_parser(tuned, tmp_path):
    text = "header\n" + "".join(random.Random(2).choices('""",,ab\r\n\n\n', k=12_000))
    (tmp_path / "sellers.csv").write_bytes(text.encode())
    session = tuned({"spark.sql.files.maxPartitionBytes": "200"})
    widths = [32, 5, 100, 2]
    records_df = read_records(session, str(tmp_path), [SELLERS])
    assert collect_sorted(records_df, "line_no", "record_text", "fields") == [
        (line_no, record, brute_force.parse_csv_fields(record))
        for line_no, record in brute_force.csv_records(text.split("\n"), widths)[1:]
        if record not in ("", "\r")
    ]


def test_invalid_records_are_quarantined_and_reload_is_idempotent(spark, tmp_path):
    valid = ["o,007, Card ,,-1.5", '"o","1","","-0","99999999.99"', ",,,,", ",,,,"]
    invalid = [
        "o,2.5,a,1,1",
        "o, 1,a,1,1",
        "o,2147483648,a,1,1",
        "o,1,a,NULL,1",
        "o,1,a,1,1.005",
    ]
    invalid += [
        "o,1,a,1,.5",
        "o,1,a,1",
        "o,1,a,1,1,",
        f"o,1,{'a' * 31},1,1",
        " ",
        'o,1,"a"b,1,1',
    ]
    input_dir = write_csv_files(tmp_path, order_payments=[*valid, "", "\r", *invalid])
    layer = Layer(spark)
    for _ in range(2):
        load_files(layer, input_dir, [PAYMENTS])
    assert collect_sorted(layer[PAYMENTS.name]) == [
        *[(None,) * 5] * 2,
        ("o", 1, None, 0, Decimal("99999999.99")),
        ("o", 7, " Card ", None, Decimal("-1.50")),
    ]
    quarantined = collect_sorted(
        layer[quarantine_table_name(PAYMENTS)], "record_text", "outcome"
    )
    assert quarantined == sorted((record, "nonconforming") for record in invalid)


def test_manifest_glob_loads_compressed_files_and_rejects_invalid_utf8(spark, tmp_path):
    (tmp_path / "geo [points]").mkdir()
    content = b"header\n01037,-1e-5,2,rio,RJ\r\n01038,1,2,s\xe3o paulo,SP\n"
    (tmp_path / "geo [points]" / "day 1.csv.gz").write_bytes(gzip.compress(content))
    layer = Layer(spark)
    load_files(layer, str(tmp_path), [GEOLOCATION], {GEOLOCATION.name: "geo *"})
    assert collect_sorted(layer[GEOLOCATION.name]) == [
        ("01037", -1e-5, 2.0, "rio", "RJ")
    ]


def test_rejections_cascade_from_parents_to_children(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path,
        order_customers=["c1,u,1,a,SP", "c1,,1,a,SP", "c2,u,1,a,SP", "c2,u,1,a,SP"],
        sellers=["s,1,a,SP", "s,1,a,toolong"],
        category_translation=[],
        products=["p,,,,,,,,"],
        market_orders=["o1,c1,new,,,,,", "o2,c2,new,,,,,", "o3,C1,new,,,,,"],
        order_items=[
            "o1,1,p,s,,1,1",
            "o1,2,p,s,,1,1",
            "o1,02,p,s,,1,1",
            "o2,1,p,s,,1,1",
        ],
    )
    layer = Layer(spark)
    load_files(layer, input_dir, DATABASE_TABLES[::-1])
    assert collect_sorted(summarize_load(layer, DATABASE_TABLES)) == [
        ("category_translation", 0, 0, 0, 0, 0, 0),
        ("market_orders", 3, 0, 0, 0, 2, 1),
        ("order_customers", 4, 0, 1, 2, 0, 1),
        ("order_items", 4, 0, 0, 2, 1, 1),
        ("products", 1, 0, 0, 0, 0, 1),
        ("sellers", 2, 1, 0, 0, 0, 1),
    ]
    assert collect_sorted(layer[ITEMS.name], "order_id", "order_item_id") == [("o1", 1)]


def test_strict_load_writes_nothing_if_any_table_has_invalid_records(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, order_payments=["o,1,card,1,1"], geolocation=['1,"1,5",2,rio,RJ']
    )
    with pytest.raises(RejectedRecordsError, match="geolocation.csv"):
        load_files(
            Layer(spark, f"{input_dir}/staging"),
            input_dir,
            [PAYMENTS, GEOLOCATION],
            strict=True,
        )
    assert not (tmp_path / "staging").exists()


def test_conformance_errors_report_line_and_column(spark, tmp_path):
    items = [
        "o,1,p,s,2018-02-30 00:00:00,,1",
        "o,1,p",
        f"o,1,{'😀' * 32},{'s' * 33},,1,1",
    ]
    records_df = read_records(
        spark, write_csv_files(tmp_path, order_items=items), [ITEMS]
    )
    assert collect_sorted(
        delivery.find_conformance_errors(records_df), "line_no", "column_name", "fault"
    ) == [
        (2, "price", "missing"),
        (2, "shipping_limit_date", "bad_value"),
        (3, None, "malformed"),
        (4, "seller_id", "too_long"),
    ]
    with pytest.raises(RejectedRecordsError):
        delivery.find_conformance_errors(records_df, strict=True)


def test_missing_input_directory_raises_instead_of_truncating_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_files(Layer(spark), str(tmp_path / "nowhere"), [PAYMENTS])

"""Tests for file import and export and the SQL database. The malformed files are synthetic."""

import csv
import json
import random
from pathlib import Path

import pytest

from coldlane import schemas
from coldlane.plans.ingest.queries import publish_readings
from coldlane.sources import exports, files
from coldlane.sources.dataset import Dataset
from coldlane.sources.price_lists import load_price_lists
from tests.builders import SERIALIZATION_EDGE_CASES, corrupted_copies, reading, table
from tests.compare import assert_same_rows, tuples


def test_directory_import_matches_file_table_import(spark, awkward_dir, tmp_path):
    files_df = Dataset(spark, awkward_dir).table("export_files")
    for row in files_df.collect():
        (tmp_path / row.file_name).write_bytes(row.content.encode())
    from_dir = files.import_readings(files.read_records(spark, str(tmp_path)))
    from_table = files.import_readings(files.split_records(files_df))
    assert_same_rows(
        from_dir.rows.drop("modified_at"), from_table.rows.drop("modified_at")
    )
    assert_same_rows(from_dir.rejected, from_table.rejected)
    assert tuples(from_dir.rejected, "file_name", "reason") == [
        ("a.csv", "wrong_field_count"),
        ("b.csv", "wrong_field_count"),
        ("cut.json", "not_an_array_of_objects"),
        ("d.jsonl", "not_an_object"),
        ("d.jsonl", "not_an_object"),
        ("notes.txt", "unknown_suffix"),
    ]


def test_format_is_detected_by_suffix_and_no_file_is_silently_skipped(spark, tmp_path):
    (tmp_path / "older").mkdir()
    readable = ["older/trip-1.json", "part-1.json"]
    hidden = [".b.jsonl", "_a.csv", "_trip.json"]
    for name in readable + hidden:
        (tmp_path / name).write_text(json.dumps([{"container_id": "A"}] * 3, indent=2))
    imported = files.import_readings(files.read_records(spark, str(tmp_path)))
    assert (
        tuples(imported.rows, "file_name")
        == [("part-1.json",)] * 3 + [("trip-1.json",)] * 3
    )
    assert tuples(imported.rejected, "file_name") == [(name,) for name in hidden]


def test_files_in_hidden_directories_or_with_unknown_suffixes_are_rejected(
    spark, tmp_path
):
    names = [
        "_new/a.csv",
        "ship/.tmp/deep/b.json",
        "ship/TRIP.CSV",
        "c.csv.zip",
        "_SUCCESS",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("[]")
    imported = files.import_readings(files.read_records(spark, str(tmp_path)))
    assert imported.rows.isEmpty()
    assert tuples(imported.rejected, "file_name", "reason") == [
        ("TRIP.CSV", "unknown_suffix"),
        ("a.csv", "name_starts_with_dot_or_underscore"),
        ("b.json", "name_starts_with_dot_or_underscore"),
        ("c.csv.zip", "unknown_suffix"),
    ]


def test_rejects_entire_json_file_unless_array_of_objects(spark):
    contents = ["", "{}", "null", "[{}, 1]", "[{}, null]", '[{}, "{}"]', "[[{}]]"]
    contents += ["[{}] x", "[],[]"]
    rows = [
        {"file_name": "a.json", "content": content}
        for content in [*contents, " [{}]\n"]
    ]
    imported = files.import_json(
        files.split_records(table(spark, rows, schemas.PRICE_FILES))
    )
    assert tuples(imported.rejected, "record") == [
        (content,) for content in sorted(contents)
    ]
    assert imported.rows.count() == 1


def test_fuzzed_json_array_imports_match_python_json_parser(spark):
    def count_objects(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return 0
        is_valid = isinstance(parsed, list) and all(
            isinstance(item, dict) for item in parsed
        )
        return len(parsed) if is_valid else 0

    valid_json = b'[{"seal": "a", "x": [1]}, {}, {"reading_id": "b"}]'
    contents = {
        f"{i}.json": raw.decode("latin-1")
        for i, raw in enumerate(corrupted_copies(valid_json))
    }
    files_df = spark.createDataFrame(list(contents.items()), schemas.PRICE_FILES)
    counts = (
        files.import_json(files.split_records(files_df))
        .rows.groupBy("file_name")
        .count()
    )
    expected = {
        name: count for name, text in contents.items() if (count := count_objects(text))
    }
    assert dict(tuples(counts)) == expected


def test_random_strings_from_python_csv_writer_are_imported_unchanged(spark, tmp_path):
    rng = random.Random(4)
    names = (
        "".join(rng.choices(' ,"\\\t#aé', k=rng.randint(1, 5))) for _ in range(3000)
    )
    rows = [(name, float(price)) for price, name in enumerate(names)]
    with open(tmp_path / "prices.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("name", "price"), *rows])
    prices = files.read_dimension(spark, str(tmp_path), schemas.COMMODITY_PRICES)
    assert tuples(prices) == sorted(rows)


def test_long_lines_are_handled_without_truncation_or_failure(spark, tmp_path):
    commas = "," * 50_000
    (tmp_path / "prices.csv").write_text(f'name,price\n{commas}\n"{commas}",1\n')
    imported = files.import_csv(
        files.read_records(spark, str(tmp_path)), schemas.COMMODITY_PRICES
    )
    assert tuples(imported.rows, "commodity_type") == [(commas,)]
    assert tuples(imported.rejected, "record") == [(commas,)]


def test_dimension_columns_are_read_by_position(spark, tmp_path):
    path = tmp_path / "50% more+.csv"
    header = b"\xef\xbb\xbfname,price\r\n"
    path.write_bytes(header + b'"Nuts, raw",3\r\n\r\n Pear ,tbd\r\na,1,extra\r\n,2')
    prices = files.read_dimension(spark, str(tmp_path), schemas.COMMODITY_PRICES)
    assert tuples(prices) == [(None, 2), (" Pear ", None), ("Nuts, raw", 3)]
    assert files.read_records(spark, str(tmp_path)).first().file_name == path.name


def test_load_price_lists_overwrites_previous_version(spark, tmp_path):
    for price in (1, 2, 2):
        price_file = {
            "file_name": "city_prices.csv",
            "content": f"a,b,c\nOslo,Pear,{price}\nshort",
        }
        lines = files.split_records(table(spark, [price_file], schemas.PRICE_FILES))
        tables = load_price_lists(lines, str(tmp_path))
    assert tuples(tables["city_prices"]) == [("Oslo", "Pear", 2)]
    assert tuples(spark.read.parquet(f"{tmp_path}/rejected_price_lines"), "record") == [
        ("short",)
    ]


def test_load_price_lists_preserves_tables_without_new_files(spark, tmp_path):
    for name, line in (
        ("commodity_prices.csv", "Pear,1"),
        ("city_prices.csv", "Oslo,Pear,2"),
    ):
        files_df = table(
            spark, [{"file_name": name, "content": f"-\n{line}"}], schemas.PRICE_FILES
        )
        tables = load_price_lists(files.split_records(files_df), str(tmp_path))
    assert [*map(tuples, tables.values())] == [[("Pear", 1)], [("Oslo", "Pear", 2)], []]


def test_rejected_dimension_lines_are_quarantined_and_logged(spark, tmp_path, caplog):
    (tmp_path / "prices.csv").write_text("name,price\nPear,1\nNuts, raw,3\n")
    quarantine_path = f"{tmp_path}/aside"
    files.read_dimension(
        spark, f"{tmp_path}/prices.csv", schemas.COMMODITY_PRICES, quarantine_path
    )
    assert tuples(spark.read.parquet(quarantine_path), "record") == [("Nuts, raw,3",)]
    assert quarantine_path in caplog.text


def test_csv_export_round_trips_with_empty_strings_as_null(spark, tmp_path):
    for _ in range(2):
        exports.write_readings_csv(
            table(spark, [*SERIALIZATION_EDGE_CASES, reading("")]), str(tmp_path)
        )
    expected = [*SERIALIZATION_EDGE_CASES, {**reading(""), "container_id": None}]
    assert_same_rows(exports.read_readings_csv(spark, str(tmp_path)), expected)
    contents = [path.read_text(encoding="utf-8") for path in tmp_path.glob("*.csv")]
    assert all(text.startswith(",".join(schemas.READINGS.names)) for text in contents)
    assert any("2024-03-01T01:00:00.000001+00:00," in text for text in contents)
    assert any("+00:00,,Dairy," in text for text in contents)


def test_csv_export_round_trips_random_strings(spark, tmp_path):
    rng = random.Random(4)
    strings = (
        "".join(rng.choices(' ,"\\\r\n\t#a\0', k=rng.randint(1, 5)))
        for _ in range(3000)
    )
    rows = [reading(text, i) for i, text in enumerate(strings)]
    exports.write_readings_csv(table(spark, rows), str(tmp_path))
    assert_same_rows(exports.read_readings_csv(spark, str(tmp_path)), rows)


def test_json_export_round_trips(spark, tmp_path):
    rows = [*SERIALIZATION_EDGE_CASES, reading("")]
    for _ in range(2):
        exports.write_readings_json(table(spark, rows), str(tmp_path))
    assert_same_rows(exports.read_readings_json(spark, str(tmp_path)), rows)
    lines = b"".join(map(Path.read_bytes, tmp_path.glob("*.json"))).splitlines()
    assert [list(json.loads(line)) for line in lines] == [schemas.READINGS.names] * len(
        rows
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_messages_match_live_readings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    live_readings = Dataset(spark, data_dir).table("raw_sensor_data_live")
    assert_same_rows(publish_readings(spark, data_dir).drop("payload"), live_readings)

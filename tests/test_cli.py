"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from coldlane import cli
from coldlane.plans.catalog import all_queries
from coldlane.sources.dataset import read_readings
from coldlane.sources.topic import Topic
from tests.builders import DAIRY, load, market, message, reading, write_tables
from tests.compare import assert_same_rows, tuples

LANDED_READINGS = [reading("A", 0), reading("A", 10)]
SENT_READING = reading("A", 20, 7)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands {data} to a small dataset and {out} to an unused path."""
    data_dir = write_tables(
        tmp_path,
        raw_sensor_data=LANDED_READINGS,
        sensor_messages=[message(0, SENT_READING), message(1, SENT_READING)],
        spoilage_reference=[DAIRY],
        container_metadata=[load("A")],
        market_price_data=[market("K", 1, 12)],
    )
    paths = {
        "data": data_dir,
        "raw": f"{data_dir}/raw_sensor_data.parquet",
        "topic": f"{data_dir}/sensor_messages.parquet",
        "out": tmp_path / "out",
    }
    return lambda command: cli.main([arg.format(**paths) for arg in command.split()])


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/out/{name}.parquet")


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())


def test_exit_code_reflects_data_quality_results(run):
    for mode, exit_code in (("resume", 1), ("deduplicate", 0)):
        run(f"ingest --topic {{topic}} --target {{out}} --table {mode} --mode {mode}")
        assert run(f"test --raw {{out}}/{mode}.parquet --target {{out}}") == exit_code


def test_builds_marts_from_price_file_or_price_table(run, stored, tmp_path):
    (tmp_path / "commodity_prices.csv").write_text(
        "commodity_type,price_per_kg\nDairy,2.5\n"
    )
    run("load-prices --files {data} --target {out}")
    for prices_path in (
        "{data}/commodity_prices.csv",
        "{out}/commodity_prices.parquet",
    ):
        run(
            f"build --raw {{raw}} --prices {prices_path} --target {{out}} --threshold 1"
        )
        actual = tuples(
            stored("mart_sensor_pricing"), "temperature_status", "price_per_kg"
        )
        assert actual == [("ALERT", 2.5)] * 2


def test_database_objects_persist_across_sessions(spark, run, tmp_path):
    spark.sql("CREATE DATABASE cargo")
    command = "build --prices {data}/commodity_prices.parquet --target {out} --database cargo --raw"
    run(f"{command} {{raw}}")
    run(f"{command} table:cargo.raw_sensor_data --threshold 1")
    run("recommend --data {data} --target {out} --database cargo")
    new_session = spark.newSession()
    for name in (
        "stg_sensor_data",
        "sensor_clean",
        "mart_sensor_pricing",
        "spoilage_arbitrage",
    ):
        assert not new_session.catalog.tableExists(name)
        assert_same_rows(new_session.table(f"cargo.{name}"), spark.table(name))
    assert (
        tuples(new_session.table("cargo.sensor_clean"), "temperature_status")
        == [("ALERT",)] * 2
    )


def test_recommend_and_flow_write_recommendations(run, stored):
    run("recommend --data {data} --target {out}")
    assert tuples(stored("spoilage_arbitrage"), "estimated_profit") == [(1042.19,)]
    run("flow --topic {topic} --data {data} --target {out}")
    assert tuples(stored("spoilage_arbitrage"), "spoilage_pct") == [(22.5,)]


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_export_can_be_imported_and_backfilled(spark, run, stored, tmp_path, kind):
    run(f"export --raw {{raw}} --target {{out}}/files --format {kind}")
    run("import --files {out}/files --target {out} --json-lines")
    run("backfill --files {out}/files --target {out} --json-lines")
    assert_same_rows(
        stored("imported_readings").drop("file_name", "modified_at"), LANDED_READINGS
    )
    assert_same_rows(
        read_readings(spark, f"{tmp_path}/out/raw_sensor_data.parquet"), LANDED_READINGS
    )


def test_follow_accepts_topic_or_readings_table(run, stored):
    run("follow alerts --source {topic} --data {data} --target {out}")
    run("ingest --topic {topic} --target {out} --history {raw}")
    run(
        "follow risk --source {out}/raw_sensor_data.parquet --data {data} --target {out}"
    )
    assert stored("alerts").count() == 2
    assert tuples(stored("spoilage_risk"), "total_valid_readings") == [(4,)]
    run("compact-days --target {out}")
    assert tuples(stored("raw_sensor_data"), "batch") == [("compacted",)] * 4


def test_resolves_kafka_url_with_options_from_properties_file(tmp_path):
    config_path = tmp_path / "kafka.properties"
    config_path.write_text("# comment=ignored\nkafka.security.protocol = SSL\n")
    assert cli.resolve_topic(
        "kafka://one:9092,two:9092/reefers", str(config_path)
    ) == Topic("one:9092,two:9092", "reefers", {"kafka.security.protocol": "SSL"})

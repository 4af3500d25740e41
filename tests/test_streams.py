"""Test that streaming results are independent of input order, batching, failures and restarts."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from coldlane import schemas
from coldlane.operators.arbitrage import spoilage_arbitrage
from coldlane.operators.spoilage import time_to_spoilage
from coldlane.operators.state import container_state
from coldlane.plans.jobs import run_flow
from coldlane.sources import dataset
from coldlane.sources.dataset import TABLES, Dataset, stream_table
from coldlane.streaming import alerts, containers, ingest, summaries
from tests.awkward_fleet import build_edge_case_tables
from tests.builders import (
    DAIRY,
    at,
    load,
    market,
    message,
    reading,
    table,
    write_parquet,
)
from tests.compare import assert_same_rows, records, run_sql, tuples

TOPIC = "sensor_messages"
LIVE = "raw_sensor_data_live"
RAW = "raw_sensor_data"

# Maps each query name to its streaming source table, job class and static input tables.
JOBS = {
    "resumable_ingest": (TOPIC, ingest.Ingest, []),
    "stream_deduplicate": (TOPIC, ingest.Deduplicate, []),
    "stream_temperature_alerts": (
        TOPIC,
        alerts.TemperatureAlerts,
        ["prices", "profiles"],
    ),
    "stream_silent_containers": (TOPIC, alerts.SilentContainers, []),
    "refresh_daily_mart": (TOPIC, summaries.DailyMart, ["readings"]),
    "upsert_container_state": (TOPIC, containers.ContainerStates, ["readings"]),
    "stream_recommendations": (
        TOPIC,
        containers.Recommendations,
        ["readings", "profiles", "metadata", "markets"],
    ),
    "stream_commodity_windows": (RAW, summaries.CommodityWindows, []),
    "stream_spoilage_risk": (LIVE, containers.SpoilageRisk, ["profiles"]),
    "stream_excursion_sessions": (LIVE, alerts.ExcursionSessions, ["profiles"]),
    "stream_anomaly_recovery": (LIVE, alerts.AnomalyRecovery, ["profiles"]),
}


class FileStreamSource:
    """A directory-backed streaming source that writes one Parquet file per `send` call."""

    def __init__(self, spark, base_dir, columns):
        self.folder = base_dir / "feed.parquet"
        self.columns = columns
        self.files = 0
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), columns)

    def send(self, *rows):
        self.files += 1
        write_parquet(self.folder / f"{self.files}.parquet", list(rows), self.columns)
        return self.stream


def crash_before_commit(job, stream):
    """Run the job and fail it after it writes a batch but before Spark commits that batch."""
    original_store = job.store

    def store_and_fail(df, batch):
        original_store(df, batch)
        raise InterruptedError("stopped by the test")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(stream)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_interrupted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, name
):
    source_table, job_class, static_inputs = JOBS[name]
    data = Dataset(spark, awkward_dir)
    source = FileStreamSource(spark, tmp_path, TABLES[source_table])
    rows = build_edge_case_tables()[source_table]
    random.Random(1).shuffle(rows)

    def create_job():
        return job_class(
            spark, f"{tmp_path}/job", *(getattr(data, attr) for attr in static_inputs)
        )

    create_job().catch_up(source.send(*rows[::2]))
    crash_before_commit(create_job(), source.send(*rows[1::2]))
    expected = run_sql(name, awkward_dir)
    assert_same_rows(
        create_job().catch_up(source.stream).select(expected.column_names), expected
    )


def test_backlog_processed_one_file_per_batch_matches_batch_result(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSource(spark, tmp_path, schemas.READINGS)
    rows = build_edge_case_tables()[RAW]
    for start in range(4):
        source.send(*rows[start::4])
    job = summaries.CommodityWindows(spark, str(tmp_path))
    query = job.start(
        stream_table(spark, str(source.folder), schemas.READINGS, files_per_batch=1)
    )
    query.awaitTermination()
    assert (query.lastProgress["batchId"], query.lastProgress["stateOperators"]) == (
        3,
        [],
    )
    assert_same_rows(job.read(), run_sql("stream_commodity_windows", awkward_dir))


def test_backlog_is_processed_in_bounded_batches_with_periodic_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dataset, "MAX_BYTES_PER_BATCH", 1)
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    rows = [reading(hours=9 * n) for n in range(5)]
    for offset, row in enumerate(rows):
        source.send(message(offset, row))
    job = ingest.Ingest(spark, str(tmp_path), compact_every=2)
    query = job.start(source.stream)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 4
    assert_same_rows(job.read(), rows)
    assert len(job.read().inputFiles()) == 3
    assert set(tuples(job.readings.scan({"2024-03-01"}), "batch")) == {("compacted",)}


@pytest.mark.parametrize("ingest_first", [True, False])
@pytest.mark.parametrize(
    "kind", [containers.ContainerStates, containers.Recommendations]
)
def test_no_data_loss_when_history_is_ingested_from_same_topic(
    spark, tmp_path, kind, ingest_first
):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    ingest_job = ingest.Ingest(spark, str(tmp_path))
    all_readings = [reading("A", -30)]
    ingest_job.readings.load_history(table(spark, all_readings))
    reference_dfs = [
        table(spark, [DAIRY], schemas.PROFILES),
        table(spark, [load("A"), load("B")], schemas.CONTAINER_METADATA),
        table(spark, [market("K", 1, 10)], schemas.MARKETS),
    ]
    is_recommendation_job = kind is containers.Recommendations

    def compute_batch_result():
        state = container_state(table(spark, all_readings))
        spoilage = time_to_spoilage(state, reference_dfs[0])
        return (
            spoilage_arbitrage(spoilage, *reference_dfs[1:])
            if is_recommendation_job
            else state
        )

    for step in range(3):
        new_readings = [
            reading(container_id, 14 * step, 2 + step)
            for container_id in "AB"[: step + 1]
        ]
        source.send(*(message(step, row) for row in new_readings))
        all_readings += new_readings
        if ingest_first:
            ingest_job.catch_up(source.stream)
        history = Dataset(spark, str(tmp_path)).history
        job = kind(
            spark,
            str(tmp_path),
            history,
            *(reference_dfs if is_recommendation_job else []),
        )
        assert_same_rows(
            job.catch_up(source.stream).drop("change"), compute_batch_result()
        )
        if not ingest_first:
            ingest_job.catch_up(source.stream)


def test_uncommitted_batch_is_not_double_counted_when_history_grows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    history = [reading(hours=0), reading(hours=1)]
    failing_job = containers.ContainerStates(
        spark, str(tmp_path), table(spark, history[:1])
    )
    failing_job.load_history()
    failing_job._update = lambda *_: None
    crash_before_commit(
        failing_job, source.send(message(0, history[1]), message(1, reading(hours=2)))
    )
    job = containers.ContainerStates(spark, str(tmp_path), table(spark, history))
    assert tuples(job.catch_up(source.stream), "total_valid_readings", "change") == [
        (3, "updated")
    ]


@pytest.mark.parametrize("kind, copies", [(ingest.Ingest, 2), (ingest.Deduplicate, 1)])
def test_ingested_readings_are_also_inserted_into_warehouse(
    spark, tmp_path, kind, copies
):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    inserted = []
    fake_warehouse = SimpleNamespace(
        append=lambda readings: inserted.extend(records(readings))
    )
    source.send(message(0, reading()), message(1, reading()), message(2, b"?"))
    crash_before_commit(
        kind(spark, str(tmp_path), warehouse=fake_warehouse), source.stream
    )
    kind(spark, str(tmp_path), warehouse=fake_warehouse).catch_up(
        source.send(message(3, reading("B")))
    )
    assert inserted == [*[reading()] * copies, reading("B")]


@pytest.mark.parametrize("zone", ["Europe/Berln", "CEST", ""])
def test_invalid_sender_time_zone_fails_before_any_write(spark, tmp_path, zone):
    with pytest.raises(ValueError, match="no time zone"):
        ingest.Ingest(spark, str(tmp_path), sender_zone=zone)
    assert not list(tmp_path.iterdir())


def test_every_replay_appends_entire_topic(spark, tmp_path):
    topic = FileStreamSource(spark, tmp_path, schemas.MESSAGES).send(
        message(0, reading()), message(1, b"?")
    )
    job = ingest.Replay(spark, str(tmp_path))
    job.readings.load_history(table(spark, [reading("old")]))
    job.catch_up(topic)
    assert_same_rows(job.catch_up(topic), [reading("old"), reading(), reading()])
    assert tuples(job.rejected.read(), "reason", "payload") == [("not_json", b"?")] * 2


def test_readings_with_extreme_or_null_timestamps_are_deduplicated(spark, tmp_path):
    timestamps = [
        "0000-06-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:00:00-05:00",
        None,
    ]
    messages = [
        message(offset, reading(timestamp=ts)) for offset, ts in enumerate(timestamps)
    ]
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    job = ingest.Deduplicate(spark, str(tmp_path))
    job.catch_up(source.send(*messages))
    assert job.catch_up(source.send(*messages)).count() == len(timestamps)
    for layout, history in (("flat", job.read()), ("partitioned", job.readings.scan())):
        state_job = containers.ContainerStates(spark, f"{tmp_path}/{layout}", history)
        actual = tuples(
            state_job.catch_up(source.stream), "total_valid_readings", "change"
        )
        assert actual == [(3, "unchanged")]


def test_container_first_seen_on_topic_stays_marked_as_inserted(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    history = table(spark, [reading("A", 5), reading("B", 5)])
    job = containers.ContainerStates(spark, str(tmp_path), history)
    job.catch_up(source.send(message(0, reading("C", 1)), message(1, reading("B", 5))))
    state = job.catch_up(
        source.send(message(2, reading("C", 2)), message(3, reading("A", 1, 4)))
    )
    assert tuples(
        state, "container_id", "change", "hours_elapsed", "current_temperature_c"
    ) == [
        ("A", "updated", 4, 2),
        ("B", "unchanged", 0, 2),
        ("C", "inserted", 1, 2),
    ]


def test_risk_row_is_deleted_when_new_commodity_has_no_profile(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.READINGS)
    job = containers.SpoilageRisk(
        spark, str(tmp_path), table(spark, [DAIRY], schemas.PROFILES)
    )
    assert job.catch_up(source.send(reading())).count() == 1
    assert job.catch_up(source.send(reading(hours=1, commodity_type="Mango"))).isEmpty()


def test_recommendation_is_deleted_when_new_commodity_has_no_market(spark, tmp_path):
    job = containers.Recommendations(
        spark,
        str(tmp_path),
        table(spark, [reading()]),
        table(spark, [DAIRY, {**DAIRY, "commodity_type": "Whey"}], schemas.PROFILES),
        table(spark, [load("A")], schemas.CONTAINER_METADATA),
        table(spark, [market("K", 1, 10)], schemas.MARKETS),
    )
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    assert job.catch_up(source.stream).count() == 1
    assert job.catch_up(
        source.send(message(0, reading(hours=1, commodity_type="Whey")))
    ).isEmpty()


def test_late_reading_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.READINGS)
    job = alerts.ExcursionSessions(
        spark, str(tmp_path), table(spark, [DAIRY], schemas.PROFILES)
    )
    assert (
        job.catch_up(source.send(reading("A", 20, 5), reading("A", 28, 7))).count() == 2
    )
    assert tuples(job.catch_up(source.send(reading("A", 24, 0)))) == [
        ("A", at(20), at(28), 3, 3)
    ]


def test_new_session_does_not_rewrite_older_session_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.READINGS)
    job = alerts.ExcursionSessions(
        spark, str(tmp_path), table(spark, [DAIRY], schemas.PROFILES)
    )
    job.catch_up(source.send(reading("A", 0, 5)))
    (first_file,) = tmp_path.glob("excursion_sessions.parquet/*/*/*.parquet")
    assert job.catch_up(source.send(reading("A", 50, 5))).count() == 2
    assert first_file.exists()


def test_container_is_listed_only_while_silent(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGES)
    job = alerts.SilentContainers(spark, str(tmp_path))
    assert job.catch_up(
        source.send(message(0, reading()), message(1, None, 6))
    ).isEmpty()
    assert tuples(job.catch_up(source.send(message(2, None, 7))), "silent_hours") == [
        (7,)
    ]
    assert job.catch_up(source.send(message(3, {"container_id": "A"}, 8))).isEmpty()


def test_publish_stream_resumes_from_checkpoint(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.READINGS)
    topic = f"{tmp_path}/topic"
    for container_id in "AB":
        query = ingest.publish_stream(
            source.send(reading(container_id)), topic, f"{tmp_path}/position"
        )
        query.processAllAvailable()
        query.stop()
    assert tuples(spark.read.json(topic), "container_id") == [("A",), ("B",)]


def test_end_to_end_flow_is_idempotent(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    crash_before_commit(ingest.Ingest(spark, str(tmp_path)), data.stream(TOPIC))
    expected = run_sql("topic_to_recommendations", awkward_dir)
    for _ in range(2):
        result = run_flow(data.stream(TOPIC), data, str(tmp_path))
        assert_same_rows(result.select(expected.column_names), expected)
    assert_same_rows(
        spark.table("stg_sensor_data"), run_sql("replay_ingest", awkward_dir)
    )

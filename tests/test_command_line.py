"""Tests for settings and for jobs run through the CLI. All addresses, credentials and events are fictitious."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest

from tests.support import make_message, to_epoch_millis, write_parquet
from tunelake import schemas, workspace
from tunelake.cli import main
from tunelake.config import Settings, SettingsError
from tunelake.plans import star
from tunelake.sources.journal import AlreadyRunningError, exclusive_run
from tunelake.sources.topics import FolderBroker, KafkaBroker

ICEBERG_ENV = {
    "TUNELAKE_TABLE_FORMAT": "iceberg",
    "TUNELAKE_CHECKPOINTS": "/checkpoints",
    "TUNELAKE_CATALOG_URI": "https://catalog.example/api/",
    "TUNELAKE_CATALOG_NAME": "music",
    "TUNELAKE_CATALOG_CLIENT_ID": "made-up-id",
    "TUNELAKE_CATALOG_CLIENT_SECRET": "made-up-secret",
}
TOKEN_ENDPOINT_KEY = "spark.sql.catalog.lakehouse.oauth2-server-uri"


def test_table_name_and_checkpoint_have_defaults():
    settings = Settings.from_env(ICEBERG_ENV)
    assert settings.table_name == "lakehouse.tunelake_raw.listen_events"
    assert settings.table_checkpoint == "/checkpoints/tables/tunelake_raw/listen_events"
    assert "made-up-secret" not in repr(settings)


def test_token_endpoint_is_derived_from_catalog_uri_unless_overridden():
    assert (
        Settings.from_env(ICEBERG_ENV).spark_settings()[TOKEN_ENDPOINT_KEY]
        == "https://catalog.example/api/v1/oauth/tokens"
    )
    custom_settings = Settings.from_env(
        {**ICEBERG_ENV, "TUNELAKE_CATALOG_TOKEN_URI": "https://login.example"}
    )
    assert (
        custom_settings.spark_settings()[TOKEN_ENDPOINT_KEY] == "https://login.example"
    )


def test_extra_catalog_options_are_passed_to_spark():
    settings = Settings.from_env(
        {
            **ICEBERG_ENV,
            "TUNELAKE_CATALOG_OPTIONS": "token-refresh-enabled=true&scope=all",
        }
    )
    expected = {
        "spark.sql.catalog.lakehouse.token-refresh-enabled": "true",
        "spark.sql.catalog.lakehouse.scope": "all",
    }
    assert expected.items() <= settings.spark_settings().items()


def test_open_broker_returns_kafka_or_folder_broker():
    assert Settings(broker="kafka://a:9092,b:9092").open_broker() == KafkaBroker(
        "a:9092,b:9092"
    )
    throttled_settings = Settings(
        broker="kafka://a:9092",
        broker_options="maxOffsetsPerTrigger=1000&minPartitions=64",
    )
    assert throttled_settings.open_broker().options == {
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert isinstance(Settings(broker="/archive").open_broker(), FolderBroker)


def test_rejects_unknown_table_format():
    with pytest.raises(SettingsError):
        Settings(table_format="csv")


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["ingest-table"], "needs TUNELAKE_BROKER, TUNELAKE_CATALOG_CLIENT_SECRET."),
        (["maintain", "vacuum"], "invalid choice"),
    ],
)
def test_usage_errors_are_reported_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments, {**ICEBERG_ENV, "TUNELAKE_CATALOG_CLIENT_SECRET": ""})
    assert complaint in capsys.readouterr().err


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Yield a function that runs a CLI command against a broker with one event per topic and returns its stdout."""
    payload = {
        "ts": to_epoch_millis("2025-01-13 10:00"),
        "userId": 5,
        "level": "free",
        "artist": "RenÃ©e",
        "song": "One",
        "city": "Alba",
        "state": "AA",
        "lat": 1.0,
        "lon": 2.0,
        "userAgent": "Web",
    }
    write_parquet(
        tmp_path / "broker/0.parquet",
        [make_message(0, payload, t) for t in schemas.EVENT_SCHEMAS],
        schemas.MESSAGE_SCHEMA,
    )
    env = {
        f"TUNELAKE_{name.upper()}": str(tmp_path / name)
        for name in ("broker", "lake", "checkpoints", "warehouse")
    }
    env |= {
        f"TUNELAKE_{name}": workspace.unique_name("cli")
        for name in ("NAMESPACE", "RAW_NAMESPACE")
    }
    original_timezone = spark.conf.get("spark.sql.session.timeZone")

    def run_command(*args: object) -> str:
        main(list(map(str, args)), env)
        return capsys.readouterr().out

    run_command.settings = Settings.from_env(env)
    run_command.table = lambda name: spark.table(f"{env['TUNELAKE_NAMESPACE']}.{name}")
    yield run_command
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


@pytest.fixture
def state_codes(run, tmp_path):
    """Ingest events into the lake, load the songs and return the path to the state lookup CSV."""
    (tmp_path / "songs.csv").write_text(
        "S1,One,A1,Renée,,,,100,1,0.5,-3,0.1,120,1999\n", encoding="utf-8"
    )
    (tmp_path / "codes.csv").write_text(
        "stateCode,stateName\nAA,Alder\n", encoding="utf-8-sig"
    )
    run("ingest-lake", "--once")
    run("load-songs", tmp_path / "songs.csv")
    return tmp_path / "codes.csv"


@pytest.mark.parametrize("build", ["hourly", "refresh"])
def test_builds_wide_view_and_enriched_listens_end_to_end(run, state_codes, build):
    run(build, state_codes)
    assert run.table("wide_streams").select("artistName", "state").collect() == [
        ("Renée", "Alder")
    ]
    run("enrich", "--once")
    assert run.table("enriched_listens").select("song_id", "state_name").collect() == [
        ("S1", "Alder")
    ]


def test_hourly_job_with_exact_facts_builds_one_fact_per_event(run, state_codes):
    run("hourly", state_codes, "--exact-facts")
    fact_counts = [
        run.table(name).filter("userKey IS NOT NULL").count()
        for name in (star.EXACT_FACT, star.SITE_FACT)
    ]
    assert fact_counts == [1, 2]


def test_reseed_updates_wide_view_without_rewriting_unrelated_tables(
    spark, run, state_codes
):
    run("hourly", state_codes)
    warehouse = run.settings.open_warehouse(spark)
    files_before = {
        name: run.table(name).inputFiles()
        for name in (schemas.LISTENS, "dim_users", "dim_songs")
    }
    state_codes.write_text("stateCode,stateName\nAA,Aspen\n")
    with warehouse.exclusive(), pytest.raises(AlreadyRunningError):
        run("reseed", "state_codes", state_codes)

    assert "dim_location" not in run(
        "reseed", "state_codes", state_codes, "--seed-only"
    )
    assert run.table("wide_streams").first().state == "Alder"
    assert "dim_location" in run("reseed", "state_codes", state_codes)
    assert run.table("wide_streams").first().state == "Aspen"
    assert {name: run.table(name).inputFiles() for name in files_before} == files_before


def test_listed_users_are_erased_from_every_fact_table(run, state_codes, tmp_path):
    run("hourly", state_codes, "--exact-facts")
    write_parquet(tmp_path / "leavers.parquet", [(5,)], "userid int")
    assert "lake/listen_events/" in run("erase", tmp_path / "leavers.parquet")
    assert not any(
        run.table(name).count()
        for name in ("fact_streams", star.EXACT_FACT, star.SITE_FACT)
    )


def test_lake_commands(run, tmp_path):
    run("ingest-lake", "--once")
    assert "month=1/day=13/hour=10" in run("list-files", tmp_path / "lake")
    assert str(tmp_path / "compacted") in run("compact-lake", tmp_path / "compacted")
    assert "2025-01-13" in run("query", "rolling_active_users", tmp_path / "lake")
    run("load-staging")
    assert run.table(schemas.LOGINS).count() == 1
    run("follow", "current_users", "hourly_plays", "--once")
    run("compact-live", "current_users")
    assert "Alba" in run("show-live", "current_users")
    assert run.table("hourly_plays").select("state", "plays").collect() == [("AA", 1)]


def test_listens_table_commands(run):
    for _ in range(2):
        assert run("check-table").count("writable") == 1
    run("ingest-table", "--once")
    run("backfill", "2025-01-13", "2025-01-13")
    run("nightly", "--now", "2100-01-01")
    snapshots = run("snapshots")
    assert "overwrite" in snapshots and "append" not in snapshots
    assert "Renée" in run("read-range", "2025-01-13", "2025-01-14")


def test_rejects_concurrent_load_or_maintenance_runs(spark, run):
    leases = {
        ("load-staging",): run.settings.open_warehouse(spark).exclusive(),
        ("nightly",): exclusive_run(spark, run.settings.upkeep_lease),
        ("maintain", "expire"): exclusive_run(spark, run.settings.upkeep_lease),
    }
    for command, lease in leases.items():
        with lease, pytest.raises(AlreadyRunningError):
            run(*command)


@contextmanager
def jvm_output(spark):
    """Capture JVM console output, such as rows printed by a console sink."""
    captured = spark._jvm.java.io.ByteArrayOutputStream()
    original_stdout = spark._jvm.scala.Console.out()
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    console.setOutDirect(spark._jvm.java.io.PrintStream(captured, True))
    try:
        yield captured
    finally:
        console.setOutDirect(original_stdout)


def test_broker_commands(spark, run, tmp_path):
    (tmp_path / "rides.csv").write_text("1,t,t,2,1.5,1,N,10,20,1,7,0,0,0,0,0,9.15,0\n")
    run("publish-rides", tmp_path / "rides.csv")
    report = run("check-topics")
    assert schemas.RIDES_TOPIC in report and "are readable" in report
    message_preview = report.partition("only showing top 1 row")[0]
    assert re.findall(r"\|\s*\S+\s*\|(\w+)\s*\|(\w+)\s*\|\n", message_preview) == [
        ("partition", "offset"),
        ("0", "0"),
    ]
    with jvm_output(spark) as captured:
        run("preview-topic", "--start", "earliest", "--once")
    assert re.search(
        r"\|1\s*\|2\s*\|1.5\s*\|10\s*\|20\s*\|1\s*\|9.15\s*\|", captured.toString()
    )
    run("check-topics", "--output", tmp_path / "offsets")
    assert spark.read.parquet(str(tmp_path / "offsets")).count() == 4
    run("watch-lateness", "--once")
    assert run.table("late_messages").select("behind_ms").isEmpty()
    run("quarantine", tmp_path / "validated", "--once")
    assert (
        spark.read.parquet(str(tmp_path / "validated"))
        .filter("verdict = 'accepted'")
        .count()
        == 3
    )


def test_query_writes_full_result_to_output(spark, run, exports, tmp_path):
    run(
        "query",
        "plan_snapshot_expiry",
        exports["awkward"],
        "--output",
        tmp_path / "plan",
    )
    assert spark.read.parquet(str(tmp_path / "plan")).count() == 40


def test_every_query_has_a_description(capsys):
    main(["queries"], {})
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)

"""End-to-end CLI tests, from synthetic source files to a trained model and a report."""

import pytest

from curbline.cli import main, reports
from curbline.feeds import FILE_NAME, YELLOW, YELLOW_REISSUE_COLUMNS, file_name
from curbline.months import Month
from tests.builders import ZONE_COLUMNS, collect_row_counts, make_trip, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write two months of source data and provide a CLI runner returning (exit code, output)."""
    for month in (Month(2021, 11), Month(2022, 1)):
        rows = [
            make_trip(f"{month}-{day:02} 10:00", zone)
            for day in range(1, 21)
            for zone in (1, 2)
        ]
        write_parquet(tmp_path / file_name(YELLOW, month), rows, YELLOW.columns)
    write_parquet(
        tmp_path / "zones.parquet", [{"locationid": 1}, {"locationid": 3}], ZONE_COLUMNS
    )

    def run_command(line):
        placeholders = {
            "SOURCE": f"{tmp_path}/{FILE_NAME}",
            "ZONES": f"{tmp_path}/zones.parquet",
        }
        args = [placeholders.get(arg, arg) for arg in line.split()]
        exit_code = main(
            args if args[0] == "report" else [*args, "--lake", str(tmp_path / "lake")]
        )
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_pipeline_from_ingestion_to_training(spark, run, tmp_path):
    exit_code, output = run("land --source SOURCE --run-date 2022-02-01")
    assert exit_code == 1 and "2021-12 is not on offer" in output
    assert run("aggregate --run-date 2022-01-01")[0] == 1

    exit_code, output = run(
        "land --source SOURCE --since 2022-01-01 --run-date 2022-03-15"
    )
    assert exit_code == 0 and output.count("'landed'") == 2
    assert "rows_written=40" in run("aggregate --run-date 2022-01-01")[1]
    assert run("backfill --first 2010-12 --last 2022-03")[1].count("Aggregation(") == 1

    assert run("train --run-date 2022-05-01")[0] == 0
    assert (tmp_path / "lake/artifacts/yellow/2022_05_01/card.json").exists()
    assert run("train --run-date 2022-05-01")[0] == 1

    assert (
        run(f"report month_coverage {tmp_path}/lake --output {tmp_path}/coverage")[0]
        == 0
    )
    present = spark.read.parquet(f"{tmp_path}/coverage").filter("present")
    assert collect_row_counts(present, "dataset", "month", "row_count") == {
        ("yellow", 11, 40): 1,
        ("yellow", 1, 40): 1,
    }


@pytest.mark.parametrize(
    "command",
    [
        "land-feeds --datasets yellow green --first 2021-11 --last 2022-01",
        "land --since 2022-01-01 --run-date 2022-03-15",
    ],
    ids=lambda command: command.split()[0],
)
def test_catch_up_reports_every_month_and_fails_on_ingestion_error(
    run, tmp_path, command
):
    # Deliberately corrupt test file.
    december_path = tmp_path / file_name(YELLOW, Month(2021, 12))
    december_path.write_bytes(b"not parquet")
    exit_code, output = run(f"{command} --source SOURCE --retries 2 --at-once 2")
    assert (
        exit_code == 1 and "yellow 2021-12 failed" in output and "attempts=3" in output
    )
    assert output.count("'landed'") == 2

    write_parquet(december_path, [make_trip("2021-12-01 10:00")], YELLOW.columns)
    exit_code, output = run(f"{command} --source SOURCE")
    assert (exit_code, output.count("'already_landed'"), output.count("'landed'")) == (
        0,
        2,
        1,
    )


def test_months_are_scored_with_point_in_time_models(spark, run, tmp_path):
    run("land --source SOURCE --since 2022-01-01 --run-date 2022-03-15")
    run("follow")
    assert run("train --run-date 2022-01-01 --through 2021-10")[0] == 1
    assert run("train --run-date 2022-01-01 --through 2021-11")[0] == 0
    assert (
        "rows_scored=40, rows_without_prediction=0" in run("score --months 2022-01")[1]
    )
    assert "rows_scored=0, rows_without_prediction=40" in run("score")[1]
    assert spark.read.parquet(f"{tmp_path}/lake/predictions/yellow").count() == 80


def test_watch_merge_and_reissue_commands(spark, run, tmp_path):
    run("land --source SOURCE --run-date 2022-01-01")
    assert "rows_written=40" in run("watch")[1]
    assert "trips_set_aside=0" in run("merge --month 2021-11")[1]

    schema = f"{YELLOW_REISSUE_COLUMNS}, file_year int, file_month int"
    write_parquet(
        tmp_path / "editions.parquet",
        [make_trip("2021-11-01 10:00", revision=1)],
        schema,
    )
    assert (
        "rows_written=1," in run(f"reissue --editions {tmp_path}/editions.parquet")[1]
    )
    assert spark.read.parquet(f"{tmp_path}/lake/dataset/yellow").count() == 1


def test_audit_fails_until_months_are_repaired(run, tmp_path):
    range_args = "--first 2021-01 --last 2022-12"
    assert run(f"audit {range_args}")[0] == 0
    run("land --source SOURCE --since 2022-01-01 --run-date 2022-03-01")
    run("aggregate --month 2021-11")
    assert run("audit --first 2021-11 --last 2021-12")[0] == 0

    corrected = [
        make_trip("2021-11-01 10:00", 1),
        make_trip("2021-11-01 10:00", None),
        make_trip("2021-10-01"),
    ]
    write_parquet(
        tmp_path / file_name(YELLOW, Month(2021, 11)), corrected, YELLOW.columns
    )
    run("land --source SOURCE --run-date 2022-01-01")
    exit_code, output = run(f"audit {range_args}")
    assert exit_code == 1 and "stale or missing: 2021-11, 2022-01" in output
    assert (
        "differing_rows=40, status='stale'" in output and "status='missing'" in output
    )
    assert run(f"audit {range_args} --repair")[1].count("Aggregation(") == 2
    assert run(f"audit {range_args}")[0] == 0


def test_screen_and_unify_handle_string_timestamps(spark, run, tmp_path):
    pickup_strings = [
        "2021-12-01 10:00:00",
        "2021-11-30 10:00:00",
        "2021-12-01",
        "unreadable",
    ]
    rows = [{YELLOW.pickup: pickup, "pulocationid": 1} for pickup in pickup_strings]
    timestamp_fields = f"{YELLOW.pickup} string, {YELLOW.dropoff} string"
    schema = f"{timestamp_fields}, pulocationid int, dolocationid int"
    write_parquet(tmp_path / file_name(YELLOW, Month(2021, 12)), rows, schema)
    assert (
        run("unify --month 2021-12")[0]
        == run("screen --month 2021-12 --zones ZONES")[0]
        == 1
    )

    run("land --source SOURCE --run-date 2022-02-01")
    output = run("screen --run-date 2022-02-01 --zones ZONES")[1]
    assert "accepted: 1" in output and "quarantined: 3" in output
    assert run("unify --month 2021-12")[0] == 0
    unified = spark.read.parquet(f"{tmp_path}/lake/unified")
    assert collect_row_counts(unified.filter("pickup_time IS NULL"), "dataset") == {
        ("yellow",): 2
    }


def test_promoted_model_predicts_and_scores(spark, run, tmp_path):
    run("run-all --source SOURCE --first 2021-11 --last 2022-01 --run-date 2022-05-01")
    assert (
        run("predict --zones ZONES")[0]
        == run("promote --model-date 2022-05-02")[0]
        == 1
    )
    assert "test_mae" in run("promote --model-date 2022-05-01")[1]

    assert run(f"predict --zones ZONES --output {tmp_path}/week")[0] == 0
    forecast_df = spark.read.parquet(f"{tmp_path}/week")
    assert collect_row_counts(forecast_df, "pulocationid", "prediction") == {
        (1, 1.0): 168,
        (3, 1.0): 168,
    }

    write_parquet(tmp_path / "inbox/1.parquet", [make_trip("2022-02-01 10:00", 1)] * 3)
    assert run(f"stream-scores --inbox {tmp_path}/inbox")[0] == 0
    scores = spark.read.parquet(f"{tmp_path}/lake/analytical/yellow_scores")
    assert collect_row_counts(scores, "qty", "abs_error") == {(3, 2.0): 1}

    assert run("train-zones --run-date 2022-05-01")[0] == 0
    assert (tmp_path / "lake/artifacts/yellow_zones/2022_05_01/card.json").exists()


@pytest.mark.parametrize(
    "line, table, rows",
    [
        ("stream-raw", "dataset/yellow", 3),
        ("stream-hours", "analytical/yellow_running", 2),
        ("stream-closed-hours --wait-hours 1", "analytical/yellow_closed", 1),
        ("stream-zones", "analytical/yellow_zone_windows", 8),
        ("stream-distinct", "distinct/yellow", 2),
        ("stream-editions --reissue-inbox REISSUES", "analytical/yellow_editions", 1),
    ],
)
def test_each_stream_writes_its_sink_table(spark, run, tmp_path, line, table, rows):
    incoming_trips = [
        make_trip("2022-02-01 10:00"),
        make_trip("2022-02-01 10:00"),
        make_trip("2022-02-01 15:00"),
    ]
    write_parquet(tmp_path / "inbox/1.parquet", incoming_trips)
    (tmp_path / "reissues").mkdir()
    line = line.replace("REISSUES", f"{tmp_path}/reissues")
    assert run(f"{line} --inbox {tmp_path}/inbox")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/lake/{table}").count() == rows


def test_reads_externally_written_table(run, tmp_path):
    existing_path = tmp_path / "lake/dataset/yellow/year=2021/month=9/yellow.parquet"
    write_parquet(existing_path, [make_trip("2021-09-01 10:00")], YELLOW.columns)
    assert "rows_written=1," in run("aggregate --month 2021-09")[1]


def test_validated_revisions_are_published_compacted_and_aggregated(run, tmp_path):
    trips = [
        make_trip(f"2022-{month}-01 10:00", revision=1) for month in ("01", "02")
    ] * 3
    write_parquet(
        tmp_path / "new/1.parquet", trips, f"{YELLOW.delivery_columns}, revision int"
    )
    assert "accepted=False" in run(f"publish --editions {tmp_path}/new")[1]
    assert (
        "accepted=True"
        in run(f"publish --editions {tmp_path}/new --required-share 0.01")[1]
    )
    assert "files_after=3" in run("compact --target-rows 1")[1]
    assert run("follow")[1].count("rows_written=1,") == 2
    assert "baseline_seconds=600" in run("train-durations")[1]


def test_backfill_reports_every_month_and_fails_on_corrupt_partition(run, tmp_path):
    raw_dir = tmp_path / "lake/dataset/yellow/year=2021"
    write_parquet(raw_dir / "month=8/yellow.parquet", [], YELLOW.columns)
    write_parquet(
        raw_dir / "month=9/yellow.parquet",
        [make_trip("2021-09-01 10:00")],
        YELLOW.columns,
    )
    # Deliberately corrupt test file.
    (raw_dir / "month=8/yellow.parquet").write_bytes(b"not parquet")
    exit_code, output = run("backfill --first 2021-01 --last 2021-12 --retries 0")
    assert exit_code == 1 and "rows_written=1," in output and "'failed'" in output
    assert "2021-08 in" in output and "yellow.parquet can't be read" in output


def test_report_discovery_excludes_helpers():
    assert {
        "hourly_od_stats",
        "top_routes",
        "backtest_demand_model",
    } <= reports().keys()
    assert not {"summarized", "trips_and_months", "conform"} & reports().keys()

"""Tests for the CLI commands, run against the shared test SparkSession."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    at,
    day,
    make_events,
    make_shop_row,
    write_tables,
)
from tillcast import cli
from tillcast.catalog import QUERIES

LOG = make_events(1, range(20))


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda *args: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        user_pay=LOG,
        user_view=LOG,
        shop_info=[make_shop_row(1)],
        event_feed=[
            (n, at(20), log_name, 1, 1, at(20))
            for n, log_name in enumerate(["pay", "view"])
        ],
        shop_revisions=[(1, 2, at(3), False, *make_shop_row(2)[1:])],
        pay_export=[(1, 1, "2024-01-01"), (1, 1, "never")],
    )


def test_list_describes_every_query(run, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_readme_describes_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"- `{name}`: " not in readme] == []


def test_features_with_table_override_and_two_output_files(
    run, data_dir, tmp_path, capsys
):
    pq.write_table(
        make_arrow_table("shop_info", [make_shop_row(1)] * 2),
        f"{data_dir}/shops.gz.parquet",
    )
    command = (
        "features",
        data_dir,
        tmp_path / "out",
        "--files",
        2,
        "--table",
        "shop_info=shops.gz.parquet",
    )
    assert run(*command) == 0
    assert len(list((tmp_path / "out").glob("part-*"))) == 2 and pq.read_table(
        tmp_path / "out"
    ).shape == (8, 44)
    assert run(*command) == 1 and "already exists" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, written, rows",
    [
        ("validate", "user_pay", 0),
        ("daily-series", "log_name=view", 20),
        ("calendar-logs", "log_name=pay", len(LOG)),
        ("ingest-export", "user_pay.parquet", 2),
    ],
)
def test_commands_write_to_new_output_directory(
    run, data_dir, tmp_path, command, written, rows
):
    assert run(command, data_dir, tmp_path / "out") == 0
    assert pq.read_table(tmp_path / "out" / written).num_rows == rows


@pytest.mark.parametrize(
    "command, rows",
    [
        ("backfill", 4),
        ("merge-counts", 42),
        ("refresh-lags", 5),
        ("upsert-shops", 2),
        ("nightly", 1),
    ],
)
def test_stateful_commands_export_results(
    run, data_dir, tmp_path, capsys, command, rows
):
    assert run(command, data_dir, tmp_path / "state", "--export", tmp_path / "out") == 0
    assert pq.read_table(tmp_path / "out").num_rows == rows
    assert (
        run("unused-files", tmp_path / "state") == 0
        and ".parquet" not in capsys.readouterr().out
    )


@pytest.mark.parametrize("command", ["validate", "backfill", "daily-series"])
def test_commands_accept_table_overrides(run, data_dir, tmp_path, command):
    Path(data_dir, "user_pay.parquet").rename(Path(data_dir, "paid.parquet"))
    assert run(command, data_dir, tmp_path / "out") == 1
    assert (
        run(command, data_dir, tmp_path / "out", "--table", "user_pay=paid.parquet")
        == 0
    )


@pytest.mark.parametrize(
    "command, option, rows",
    [("daily-series", "--series", 4), ("compact-logs", "--log-store", 5)],
)
def test_features_reads_upstream_command_output(
    run, data_dir, tmp_path, command, option, rows
):
    assert run(command, data_dir, tmp_path / "stored") == 0
    assert run("features", data_dir, tmp_path / "out", option, tmp_path / "stored") == 0
    assert pq.read_table(tmp_path / "out").shape == (rows, 44)


def test_audit_supports_csv_tables(run, data_dir, tmp_path, capsys):
    assert run("features", data_dir, tmp_path / "table", "--format", "csv") == 0
    assert (
        run(
            "audit", data_dir, tmp_path / "table", tmp_path / "stale", "--format", "csv"
        )
        == 0
    )
    assert "|pay_events_9|4|4|6|0|" in capsys.readouterr().out.replace(" ", "")


def test_score_nights_requires_only_state_directory(run, tmp_path):
    feed = [
        (n, at(20 + n // 2), log_name, 1, 1, at(20 + n // 2))
        for n, log_name in enumerate(["pay", "view", "pay"])
    ]
    data_dir = write_tables(
        tmp_path / "in", user_pay=LOG, user_view=LOG, event_feed=feed
    )
    assert run("nightly", data_dir, tmp_path / "state") == 0
    assert run("score-nights", tmp_path / "state", "--export", tmp_path / "out") == 0
    assert pq.read_table(tmp_path / "out")["actual_events"].to_pylist() == [1]


def test_missing_input_error_includes_filename(run, tmp_path, capsys):
    assert run("features", tmp_path, tmp_path / "out") == 1
    assert (
        "user_pay.parquet" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_merge_counts_defers_events_after_cutoff_date(run, data_dir, tmp_path):
    for cutoff_date, expected_count in ((day(19), 40), (day(20), 42)):
        output_dir = tmp_path / str(cutoff_date)
        assert (
            run(
                "merge-counts",
                data_dir,
                tmp_path / "state",
                "--through",
                cutoff_date,
                "--export",
                output_dir,
            )
            == 0
        )
        assert pq.read_table(output_dir).num_rows == expected_count


def test_stream_ingests_each_file_exactly_once(run, data_dir, tmp_path):
    landing_dir = tmp_path / "landing" / "user_view.parquet"
    landing_dir.mkdir(parents=True)
    for num_copies in (1, 2):
        shutil.copy(
            f"{data_dir}/user_view.parquet", landing_dir / f"{num_copies}.parquet"
        )
        output_dir = tmp_path / f"out-{num_copies}"
        assert (
            run(
                "stream",
                "view-visits",
                landing_dir.parent,
                tmp_path / "state",
                "--export",
                output_dir,
            )
            == 0
        )
        assert sum(
            pq.read_table(output_dir)["view_events"].to_pylist()
        ) == num_copies * len(LOG)


def test_query_accepts_date_option_only_when_supported(run, data_dir, capsys):
    assert (
        run("query", "next_day_scoring_features", data_dir, "--date", "2024-03-06") == 0
    )
    assert "Wednesday" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", "daily_activity", data_dir, "--date", "2024-03-06")

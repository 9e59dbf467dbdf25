"""Tests for the command-line interface."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.plans.daily.duckdb_sql import DAILY_STATS_GAPS
from tallyhouse.plans.personnel.duckdb_sql import PERSONNEL_UPSERT_SET
from tallyhouse.sources.data_folder import table_path
from tests.comparing import assert_results_equal, run_sql


@pytest.fixture
def run(spark):
    return lambda command_line: cli.main(command_line.split(), spark)


@pytest.fixture
def adopt(run, odd_dir, tmp_path):
    def adopt_table(name):
        run(
            f"adopt --name {name} --parquet-path {table_path(odd_dir, name)} --table-path {tmp_path}/{name}"
        )
        return f"{tmp_path}/{name}"

    return adopt_table


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert cli.COMMANDS[command].__doc__.split()[0] in capsys.readouterr().out


def test_stream_upsert_loads_table_from_inbox(run, odd_dir, tmp_path):
    run(
        f"stream-upsert --inbox {odd_dir}/hr_source.parquet {tmp_path}/checkpoint --people-path {tmp_path}/people"
    )
    assert list(tmp_path.glob("people/*/_SUCCESS"))


def test_query_writes_parquet_and_rejects_unknown_name(spark, run, odd_dir, tmp_path):
    run(
        f"query --name daily_stats_gaps --data-dir {odd_dir} --output-path {tmp_path}/gaps"
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/gaps"), run_sql(odd_dir, DAILY_STATS_GAPS)
    )
    with pytest.raises(SystemExit, match="daily_stats_gaps"):
        run(f"query --name unknown --data-dir {odd_dir}")


def test_loads_jdbc_config_from_json_file(tmp_path):
    (tmp_path / "db.json").write_text(
        json.dumps({"url": "jdbc:derby:memory:none", "connections": 2})
    )
    options = cli.build_parser().parse_args(
        f"publish-daily --daily-path x --target {tmp_path}/db.json".split()
    )
    assert (options.target.url, options.target.connections) == (
        "jdbc:derby:memory:none",
        2,
    )

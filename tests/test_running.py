"""Test the CLI and output folder resolution."""

import threading
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from ledgerspark import cli, workspace
from ledgerspark.sources.roster import filter_by_names
from tests.support import read_stored_workbook


def test_cli_options_map_to_job_keyword_arguments():
    argv = "shopee_order_master in --start 1/2/2026 --end 2026-2-8 --merchants a b --rate 0.2".split()
    options = cli.build_parser().parse_args(argv)
    assert (options.start, options.end) == (date(2026, 2, 1), date(2026, 2, 8))
    assert (options.merchants, options.rate, options.output) == (
        ["a", "b"],
        Decimal("0.2"),
        None,
    )


def test_cli_rejects_invalid_date(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args("grab_baseline in --start 31/02/2026".split())
    assert "is not a date" in capsys.readouterr().err


def test_cli_fails_on_missing_input_folder(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["grab_baseline", str(tmp_path / "absent")])
    assert "there is no table grab_ledger" in capsys.readouterr().err


def test_cli_runs_job_and_saves_report(spark, tables, output, capsys):
    data_dir = tables(
        outlet_roster=[{"outlet_name": "Sate 100%"}, {"outlet_name": "Sate"}]
    )
    cli.main(
        [
            "roster_search",
            data_dir,
            "--terms",
            "0%",
            "--save",
            str(output),
            "--format",
            "xlsx",
        ]
    )
    assert "Sate 100%" in capsys.readouterr().out
    [path] = output.glob("roster_search/*.xlsx")
    assert read_stored_workbook(path)["Report"][1:] == [
        ["1", "Sate 100%", "[outlet_name]", "[0%]"]
    ]


@pytest.mark.parametrize(
    ("match", "found"), [("exact", 1), ("merchant", 2), ("substring", 3)]
)
def test_filter_by_names_applies_match_mode(spark, match, found):
    names_df = spark.createDataFrame(
        [(" CAFÉ",), ("Café_",), ("Le Café",), (None,)], "name string"
    )
    assert filter_by_names(names_df, "name", ["café "], match).count() == found


def test_workspace_uses_configured_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert workspace.resolve_output_folder(spark, None).startswith(f"{shared_dir}/")
    assert all(
        shared_dir in path for path in workspace.measured(spark.range(3)).inputFiles()
    )


def test_shared_folder_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_steps_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(workspace.run_concurrently(spark, barrier.wait, barrier.wait)) == [
        0,
        1,
    ]

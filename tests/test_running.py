"""Tests for settings, the scratch directory and the CLI."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotelens import Settings
from quotelens.cli import main
from quotelens.queries import QUERIES
from quotelens.session import materialize, scratch_path, temporary_scratch
from tests.support import values
from tests.tables import january_date, make_desk_price, make_quote

VALID_PARAMS = {
    "as_of": "2024-01-30",
    "lag_days": 3,
    "keep": 3,
    "batch": "EOD",
    "sectors": ["2.0_Mezz"],
}


def test_settings_parse_nested_config():
    settings = Settings.from_dict(
        {**VALID_PARAMS, "color": {"tainted": ["DLR1"]}, "models": {"seed": 7}}
    )
    assert (settings.as_of, settings.color.tainted, settings.models.seed) == (
        january_date(30),
        ["DLR1"],
        7,
    )


@pytest.mark.parametrize(
    "change",
    [
        {"as_of": "30/01/2024"},
        {"lag_days": -1},
        {"keep": 0},
        {"keep": "3"},
        {"batch": ""},
        {"sectors": []},
        {"sectors": "2.0_Mezz"},
        {"date_style": "ISO"},
        {"colour": {}},
        {"color": {"band": [105, 10]}},
        {"models": {"forest_trees": 0}},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings.from_dict({**VALID_PARAMS, **change})


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        inner_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not inner_path.exists() and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")


@pytest.fixture
def arguments(make_desk, tmp_path):
    make_desk(dealer_quotes=[make_quote(99.0)], prices=[make_desk_price(98.0)])
    (tmp_path / "settings.json").write_text(json.dumps(VALID_PARAMS))
    return [
        "--data",
        str(tmp_path / "data"),
        "--settings",
        str(tmp_path / "settings.json"),
    ]


def test_cli_runs_actions_by_name(spark, arguments, tmp_path):
    output_args = [
        "--store",
        str(tmp_path / "store"),
        "--output",
        str(tmp_path / "sheet"),
    ]
    main(["run", *arguments, *output_args, "--actions", "Color", "Data"])
    assert values(spark.read.parquet(str(tmp_path / "sheet")), "sec_id", "diff") == [
        ("A", -1)
    ]


def test_cli_lists_and_previews_queries(arguments, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "price_snapshot", *arguments])
    assert "2.0_Mezz" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [["run"], ["run", "--store", "unused", "--actions", "Other"], ["query", "other"]],
)
def test_invalid_command_exits_with_usage_error(arguments, command):
    with pytest.raises(SystemExit, match="2"):
        main([*command, *arguments])

"""Tests for settings, the CLI and scratch space."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from closecast import cli, runtime
from closecast.catalog import jobs
from closecast.settings import DEFAULTS, Settings
from closecast.sources.files import Location

REPO_ROOT = Path(__file__).parent.parent


@pytest.mark.parametrize(
    "values",
    [
        {"today": "2025-03-13"},
        {"sequence_length": 0},
        {"n_trials": 2.5},
        {"epochs": True},
        {"train_share": 1.5},
        {"mape_max": float("nan")},
        {"evaluation_lag_days": -1},
        {"promotion_metric": ""},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)


def test_from_toml_loads_example_and_rejects_unknown_keys(tmp_path):
    assert Settings.from_toml(REPO_ROOT / "settings.example.toml") == DEFAULTS
    (tmp_path / "typo.toml").write_text("epocs = 3")
    with pytest.raises(ValueError, match="epocs"):
        Settings.from_toml(tmp_path / "typo.toml")


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (REPO_ROOT / "README.md").read_text()
    assert [
        name for name in jobs() if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    folder = runtime.create_scratch_folder(spark)
    assert folder.exists()
    assert folder.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_space_is_released_on_context_exit(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            runtime.run_in_parallel(spark, lambda: runtime.materialize(spark.range(3)))
        )
        return intermediate_dfs[0]

    with runtime.releasing_scratch():
        result = runtime.materialize_and_release(spark, compute)
        assert (
            not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
            and result.count() == 3
        )
    assert not Location(spark, result.inputFiles()[0]).exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_folder(cluster_session)

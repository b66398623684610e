"""Tests for the CLI, the shared checkpoint directory and parallel Spark actions."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from churnlab import cli
from churnlab.sources.files import Folder
from churnlab.sources.tables import materialize
from churnlab.workspace import (
    checkpoint_df,
    new_shared_path,
    run_in_parallel,
    scratch_space,
    get_shared_root,
)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    with scratch_space(spark):
        scratch_file = Folder(spark, materialize(existing_df).inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists() and existing_df.count() == 3


def test_cli_prints_and_saves_job_result(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(["model_auc", small_dir, "--save-as", str(tmp_path / "areas")])
    assert "is_best" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "areas")).count() == 3


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(root).glob("*/rdd-*"))
    checkpointed_df = checkpoint_df(spark.range(3))
    assert (
        set(Path(root).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert new_shared_path(spark, "job").startswith(f"{root}/job-")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="invalid literal"):
        run_in_parallel(spark, [partial(int, "1"), partial(int, "one")])

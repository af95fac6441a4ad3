"""Test the shared checkpoint directory and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from quarterlake import cli
from quarterlake.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    get_shared_folder,
    temporary_stages,
    generate_unique_token,
)
from tests.support import local


class FakeSparkContext:
    """Minimal SparkContext stub for resolving the shared checkpoint directory."""

    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"{folder}/application"


def session(spark_context, **settings):
    return SimpleNamespace(sparkContext=spark_context, conf=settings)


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/application"])
def test_configured_checkpoint_dir_is_used(in_use):
    cluster_session = session(
        FakeSparkContext("yarn", in_use), **{CHECKPOINT_SETTING: "hdfs://names/shared"}
    )
    assert get_shared_folder(cluster_session) == "hdfs://names/shared/application"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session(FakeSparkContext(master)))


def test_local_session_creates_checkpoint_dir_once():
    local_session = session(FakeSparkContext("local[2]"))
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        local(get_shared_folder(spark)) in local(file).parents for file in files
    )


def test_temporary_stages_deletes_only_data_materialized_in_its_context(spark):
    before_df = materialize(spark.range(1))
    with temporary_stages(spark):
        temporary_dfs = [
            materialize(before_df),
            *run_concurrently(spark, [lambda: materialize(before_df)]),
        ]
    after_df = materialize(before_df)
    exists = [
        local(df.inputFiles()[0]).exists()
        for df in (before_df, *temporary_dfs, after_df)
    ]
    assert exists == [True, False, False, True]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_readme_lists_every_main_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    names = [
        name
        for name, job in cli.discover_jobs().items()
        if job.__module__.endswith(".jobs")
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_cli_passes_options_to_job_and_writes_result(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    prefix = f"team_{generate_unique_token()}"
    output_path = str(tmp_path / "result")
    storage_args = [
        "--warehouse",
        str(tmp_path / "tables"),
        "--schema-prefix",
        prefix,
        "--output",
        output_path,
    ]
    cli.main(
        [
            "population_stats",
            tiny_dir,
            "--first-year",
            "2013",
            "--last-year",
            "2013",
            *storage_args,
        ]
    )

    (output_row,) = spark.read.parquet(output_path).collect()
    assert output_row.mean_population > 0 and output_row.stddev_population is None
    assert spark.table(f"{prefix}_serving.vw_population_stats").collect() == [
        output_row
    ]

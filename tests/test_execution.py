"""Tests for physical plan properties, the shared folder and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import physical_plan
from trackloom import cli
from trackloom.plans import catalog, charts, features, responses
from trackloom.session import (
    checkpoint,
    resolve_output_folder,
    scratch,
    get_shared_folder,
)
from trackloom.sources.versions import read_table

LAZY_RELATIONAL_JOBS = [
    catalog.search_artist,
    catalog.lookup_track,
    catalog.duplicate_tracks,
    catalog.describe_catalog,
    features.seed_cosine_scores,
    responses.flatten_playlist,
    responses.artist_worklist,
    responses.lookup_outcomes,
    charts.chart_movement,
    charts.chart_new_entries,
]


@pytest.mark.parametrize("job", LAZY_RELATIONAL_JOBS)
def test_relational_jobs_stay_distributed_and_in_the_jvm(
    spark, awkward_dir, like_a_large_table, job
):
    plan = physical_plan(job(spark, awkward_dir))
    for forbidden_pattern in (
        "Python",
        "InArrow",
        "SinglePartition",
        "CartesianProduct",
        "NestedLoop",
    ):
        assert forbidden_pattern not in plan


def test_json_parsing_is_not_duplicated_in_physical_plan(spark, awkward_dir):
    plan = physical_plan(responses.flatten_playlist(spark, awkward_dir))
    assert plan.count("from_json(StructField(document") == 1
    assert plan.count("from_json(StructField(marker") == 1


@pytest.mark.parametrize(
    "job", [features.seed_cosine_scores, features.topk_cosine, catalog.duplicate_tracks]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_dir, settings, job):
    settings("spark.sql.adaptive.enabled", "false")
    stages = job(spark, awkward_dir)._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < 8_000
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_folder(spark)
    assert get_shared_folder(spark) == get_shared_folder(spark)
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialise:
        (file_uri,) = materialise(spark.range(0, 3, 1, 1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).parents[1].exists()


def test_duplicate_tracks_uses_single_join(spark, awkward_dir, like_a_large_table):
    assert (
        physical_plan(catalog.duplicate_tracks(spark, awkward_dir)).count("Join") == 1
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(yarn_session)


def test_cli_exposes_grouped_settings_as_individual_options(
    spark, awkward_dir, tmp_path
):
    cli.main(
        [
            "autoencoder_train",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--epochs",
            "2",
        ]
    )
    assert read_table(spark, f"{tmp_path}/plain/epoch_losses").count() == 2

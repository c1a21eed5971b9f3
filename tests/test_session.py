from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from marketpanel.session import (
    CHECKPOINT_SETTING,
    checkpoint_as_table,
    run_stages,
    scratch_folder,
    run_concurrently,
)


def folder_of(table) -> Path:
    return Path(unquote(urlparse(table.inputFiles()[0]).path)).parent


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in scratch_folder(spark, "store")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "store")


def test_all_steps_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]


def test_stages_delete_only_their_own_intermediate_checkpoints(spark):
    source = checkpoint_as_table(spark.range(3))
    folders = []

    def double_ids(df):
        (doubled_df,) = run_concurrently(
            spark, lambda: checkpoint_as_table(df.selectExpr("2 * id AS id"))
        )
        folders.extend(map(folder_of, (df, doubled_df)))
        return doubled_df

    result = run_stages(source, [double_ids, double_ids])
    assert sorted(row.id for row in result.collect()) == [0, 4, 8]
    assert [folder.exists() for folder in folders] == [True, False, False, False]


def test_failed_stage_preserves_previous_stage_output(spark):
    stage_inputs = []

    def failing_stage(df):
        stage_inputs.append(df)
        raise ValueError

    with pytest.raises(ValueError):
        run_stages(spark.range(3), [lambda df: df.filter("id > 0"), failing_stage])
    run_stages(spark.range(1), [checkpoint_as_table])
    assert stage_inputs[0].count() == 2


def test_concurrent_stages_preserve_each_others_checkpoints(spark):
    runs = (
        lambda n=n: run_stages(spark.range(n), [checkpoint_as_table] * 2)
        for n in (2, 5)
    )
    assert [result.count() for result in run_concurrently(spark, *runs)] == [2, 5]

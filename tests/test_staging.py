import pytest

from trialmill.folders import Location
from trialmill.scale import memory, staging
from trialmill.scale.staging import get_shared_folder, stage, workspace


def list_scratch_names(spark):
    return set(Location(spark, get_shared_folder(spark)).names())


def test_workspace_cleans_up_all_but_retained_results(spark):
    existing_df = stage(spark.range(5))
    names_before = list_scratch_names(spark)
    with workspace() as retain_outer:
        with workspace() as retain_inner:
            doubled_df = retain_inner(stage(existing_df).selectExpr("2 * id AS id"))
        result_df = retain_outer(doubled_df.where("id > 4"))
    assert len(list_scratch_names(spark) - names_before) == 1
    assert sorted(row.id for row in result_df.collect()) == [6, 8]
    assert existing_df.count() == 5


def test_workspace_is_cleaned_up_after_failure(spark):
    names_before = list_scratch_names(spark)
    with pytest.raises(RuntimeError), workspace():
        stage(spark.range(5))
        raise RuntimeError("stopped")
    assert list_scratch_names(spark) == names_before


def test_cleanup_skips_folder_not_created_by_application(spark, tmp_path):
    Location(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()


def test_driver_memory_is_released_after_each_staging_call(spark, monkeypatch):
    release_results = []

    def record_release(session):
        release_results.append(memory.release_driver_memory(session))

    monkeypatch.setattr(staging, "release_driver_memory", record_release)
    assert stage(stage(spark.range(5))).count() == 5
    assert release_results == [True, True]


def test_staging_succeeds_when_jvm_cannot_release_memory(spark, monkeypatch):
    monkeypatch.setattr(memory, "_TRIM", "unknownCommand")
    assert not memory.release_driver_memory(spark)
    assert stage(spark.range(5)).count() == 5

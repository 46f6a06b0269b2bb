"""Tests for the storage location and cleanup of intermediate results."""

import pytest

from rosterloom import workspace


@pytest.fixture
def name_shared_folder(spark, monkeypatch):
    """Mock the shared folder setting, which cannot be changed on a running session."""

    def set_shared_folder(folder):
        monkeypatch.setattr(
            spark.conf, "get", {workspace.SHARED_FOLDER_SETTING: folder}.get
        )

    return set_shared_folder


def test_materialize_writes_to_shared_folder(spark, tmp_path, name_shared_folder):
    name_shared_folder(str(tmp_path))
    df = workspace.materialize(spark.range(3))
    assert df.count() == 3
    assert all(path.startswith(tmp_path.as_uri()) for path in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path, name_shared_folder):
    name_shared_folder(str(tmp_path))
    (tmp_path / "kept.txt").write_text("belongs to someone else")
    with workspace.scratch_scope(spark):
        workspace.materialize_all(spark.range(1), spark.range(2))
        assert len(list(tmp_path.glob("*/step-*"))) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_materialize_requires_shared_folder_outside_local_mode(
    spark, monkeypatch, name_shared_folder
):
    name_shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspace.materialize(spark.range(1)).count() == 1
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.materialize(spark.range(1))

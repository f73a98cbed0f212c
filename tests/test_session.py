"""Tests for scratch paths, temporary fallback settings and concurrent jobs."""

from unittest.mock import Mock

import pytest

from tillmart.session import (
    CHECKPOINT_SETTING,
    fallback_settings,
    run_concurrently,
    scratch_path,
    shared_folder,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "work").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert scratch_path(spark, "work") != scratch_path(spark, "work")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)


def test_fallback_settings_do_not_override_session_config(spark):
    with fallback_settings(spark, {"spark.sql.shuffle.partitions": "999"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "999"


def test_fallback_setting_persists_until_last_context_exits(spark):
    first_ctx, second_ctx = (
        fallback_settings(spark, {"spark.example": "on"}) for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get("spark.example") == "on"
    assert spark.conf.get("spark.example", None) is None


def test_failing_job_does_not_cancel_other_jobs(spark):
    other_job = Mock()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: other_job())
    other_job.assert_called_once()

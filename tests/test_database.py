"""Tests for publishing and copying tables."""

from datetime import date
from pathlib import Path

import pytest
from shelfline.sources.backups import BackupStore
from shelfline.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
)
from tests.support.tables import version

DAY = date(2024, 3, 1)


def read_all_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture
def backups(spark, tmp_path):
    return BackupStore(spark, str(tmp_path / "backups"))


def test_scratch_folders_and_checkpoints_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    checkpointed_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert create_scratch_folder(spark, "work").path.startswith(
        f"file:{checkpoint_dir}/work-"
    )

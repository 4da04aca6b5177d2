"""Removal of outdated table versions over small made-up feeds."""

from pathlib import Path
from spendlake.sources.storage import Warehouse
from tests import feeds


def test_folders_of_others_are_never_removed(spark, tmp_path):
    (tmp_path / "run=1" / "attempt=a").mkdir(parents=True)
    Warehouse(spark, str(tmp_path)).remove([str(tmp_path / "run=1" / "attempt=a"), str(tmp_path)])
    assert (tmp_path / "run=1" / "attempt=a").exists()

"""History files that land in numbers. All records here are made up for the test."""

import os

from hirelake.streaming.migration import run_incremental_migration
from hirelake.warehouse import Warehouse


def test_many_small_files_are_one_micro_batch(spark, tmp_path):
    folder = tmp_path / "files/landing/departments"
    folder.mkdir(parents=True)
    for i in range(130):
        (folder / f"part_{i:03d}.csv").write_text(f"{i},Department {i}\n")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    run_incremental_migration(spark, f"{tmp_path}/files", "departments", warehouse, f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    assert warehouse.read("departments").count() == 130
    assert os.listdir(tmp_path / "state") == ["batch=0"]

"""Test bulk file moves using empty placeholder files."""

import pytest
from py4j.protocol import Py4JJavaError

from starload import files


def test_commit_record_moves_only_after_all_data_files(spark, tmp_path):
    names = [*(f"{number}.parquet" for number in range(100)), "record.json"]
    targets = {name: tmp_path / f"period={len(name)}" / name for name in names}
    for name in set(names) - {"50.parquet"}:
        (tmp_path / name).touch()
    moves = {str(tmp_path / name): str(target) for name, target in targets.items()}
    journal_path = tmp_path / "agenda.json"

    with pytest.raises((OSError, Py4JJavaError)):
        files.move_all(spark, moves, str(journal_path), str(tmp_path / "spare"))
    assert journal_path.exists() and not targets["record.json"].exists()

    (tmp_path / "50.parquet").touch()
    files.finish_moves(spark, str(journal_path))
    assert (
        all(target.exists() for target in targets.values())
        and not journal_path.exists()
    )

"""Addresses of files that tasks write themselves."""

import pytest

from dockflow.sources import storage


def test_paths_with_and_without_a_scheme_name_the_same_file(spark, tmp_path):
    plain, full = (storage.task_uri(spark, f"{scheme}{tmp_path}/a/b.txt") for scheme in ("", "file://"))
    assert plain == full == f"file://{tmp_path}/a/b.txt"
    storage.write_file(plain, b"content")
    assert storage.read_file(full) == b"content"


def test_storage_that_tasks_cannot_open_is_refused(spark, tmp_path, monkeypatch):
    monkeypatch.delitem(storage.ARROW_SCHEMES, "file")
    with pytest.raises(ValueError, match="file://"):
        storage.task_uri(spark, str(tmp_path))

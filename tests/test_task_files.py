from types import SimpleNamespace

import pytest
from pyarrow import fs

from hrefinery import task_files
from tests.helpers import Interrupted


def test_write_is_atomic_and_retry_overwrites_file(tmp_path):
    uri, path = f"file:{tmp_path}/new/a b%41#?.gz", tmp_path / "new" / "a b%41#?.gz"
    with pytest.raises(Interrupted), task_files.publishing(uri) as file:
        file.write(b"half")
        raise Interrupted
    assert not path.exists()
    for content in (b"first attempt", b"second attempt"):
        with task_files.publishing(uri) as file:
            file.write(content)
    with task_files.open_ranges(uri) as file:
        assert path.read_bytes() == b"second attempt" and file.read_at(3, 7) == b"att"


def test_remote_connection_is_cached_and_uses_arrow_uri_scheme(tmp_path, monkeypatch):
    (tmp_path / "key").write_bytes(b"content")
    requested_uris = []

    def fake_from_uri(uri):
        requested_uris.append(uri)
        return fs.LocalFileSystem(), str(tmp_path)

    monkeypatch.setattr(
        task_files,
        "fs",
        SimpleNamespace(FileSystem=SimpleNamespace(from_uri=fake_from_uri)),
    )
    monkeypatch.setattr(task_files, "_connections", {})
    for _ in range(2):
        # The bucket name is a placeholder.
        with task_files.open_buffered("s3a://example/key") as file:
            assert file.read() == b"content"
    assert requested_uris == ["s3://example/"]


def test_rejects_relative_path():
    with pytest.raises(ValueError, match="absolute"):
        task_files.open_ranges("here/file")

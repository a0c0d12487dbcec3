"""Tests for model files on an unmounted object store, using a local directory as a fake bucket."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyarrow import fs

from tillscope.llm import lm_blocks, lm_scoring, packed_arrays


@pytest.fixture
def opened(monkeypatch, tmp_path) -> list[str]:
    """Redirect Arrow filesystem access to a local directory and record the requested URIs."""
    uris = []
    local_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())

    def from_uri(uri: str) -> tuple[fs.FileSystem, str]:
        uris.append(uri)
        return local_fs, uri.rpartition("/")[2]

    fake_fs = SimpleNamespace(
        FileSystem=SimpleNamespace(from_uri=from_uri),
        LocalFileSystem=fs.LocalFileSystem,
    )
    monkeypatch.setattr(packed_arrays, "fs", fake_fs)
    return uris


def test_arrays_round_trip_through_s3a_uri(opened, tmp_path):
    packed_arrays.write_arrays(
        "s3a://bucket/arrays", [np.arange(5, dtype=np.uint8), np.array([], np.int64)]
    )
    assert [
        values.tolist() for values in packed_arrays.mmap_arrays("s3a://bucket/arrays")
    ] == [[0, 1, 2, 3, 4], []]
    assert opened == ["s3://bucket/arrays"] * 2
    assert [path.name for path in tmp_path.iterdir()] == ["arrays"]


def test_task_fetches_each_shard_once_across_requests(opened):
    model = lm_scoring.NgramModel(
        "s3://bucket", order=2, discount=0.9, shard_tokens=1, tokens=2
    )
    for shard in range(model.shards):
        packed_arrays.write_arrays(
            model.file(1, shard), [np.array([7]), np.array([1 + shard]), np.array([3])]
        )
    opened.clear()
    lookup_keys = np.array([[7, 8]])
    requests = (
        lm_blocks.build_shard_messages(block, np.full(2, shard), lookup_keys)
        for shard in (0, 1)
        for block in range(3)
    )
    replies = [
        packed_arrays.unpack(reply["payload"][0].as_py())
        for reply in lm_scoring._serve_lookups(requests, model, 1)
    ]
    assert [reply.tolist() for reply in replies] == [[[1, 0], [3, 0]]] * 3 + [
        [[2, 0], [3, 0]]
    ] * 3
    assert opened == [model.file(1, 0), model.file(1, 1)]

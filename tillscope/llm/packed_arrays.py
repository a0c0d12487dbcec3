"""Serialise integer arrays to compact binary DataFrame values and to files that tasks can memory-map."""

import re
import struct
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

_SHAPE = struct.Struct("<BB")
# At high shard counts most messages hold only one or two n-grams, so compressor setup would dominate their cost.
_FEWEST_COMPRESSED = 32
_UNCOMPRESSED = 0


def pack(matrix: np.ndarray) -> bytes:
    """Byte-shuffle and compress a wide matrix of non-negative integers. Small matrices are stored uncompressed."""
    if matrix.size < _FEWEST_COMPRESSED:
        return _SHAPE.pack(_UNCOMPRESSED, len(matrix)) + matrix.astype("<i8").tobytes()
    byte_width = max((int(matrix.max()).bit_length() + 7) // 8, 1)
    compressor = zstandard.ZstdCompressor(1).compressobj(byte_width * matrix.size)
    parts = [_SHAPE.pack(byte_width, len(matrix))]
    for byte_index in range(byte_width):
        for plane in (matrix >> 8 * byte_index).astype(np.uint8, order="C"):
            parts += [
                compressor.compress(plane),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode a matrix serialised by `pack`, using int32 when the stored byte width guarantees that values fit."""
    byte_width, n_rows = _SHAPE.unpack_from(packed)
    if byte_width == _UNCOMPRESSED:
        return np.frombuffer(packed, "<i8", offset=_SHAPE.size).reshape(n_rows, -1)
    planes = np.frombuffer(
        zstandard.decompress(packed[_SHAPE.size :]), np.uint8
    ).reshape(byte_width, n_rows, -1)
    matrix = planes[-1].astype(np.int32 if byte_width < 4 else np.int64)
    for plane in planes[-2::-1]:
        matrix <<= 8
        matrix |= plane
    return matrix


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write arrays to a single file on shared storage. The write is atomic, so task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    columns = [
        pa.LargeListArray.from_arrays([0, len(values)], values) for values in arrays
    ]
    batch = pa.record_batch(columns, list(map(str, range(len(columns)))))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def mmap_arrays(uri: str) -> list[np.ndarray]:
    """Return the stored arrays as memory-mapped views, falling back to a regular read on non-local filesystems."""
    filesystem, path = _resolve_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI.

    Arrow does not recognise Hadoop's ``s3a`` and ``s3n`` connector schemes, so they are rewritten to ``s3``.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

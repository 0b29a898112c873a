"""Serialize arrays of numeric records into compact binary values for a shuffle.

Each field is split into byte planes, one per byte position, and the compressible planes are
compressed. Repeated sorted keys then take little space, and small integers take one byte. Large
64-bit values, such as hashes, are stored separately so they do not hurt compression of the small
ones. Planes are encoded and decoded for all packed values at once, so short values add no array
operations of their own.

A packed value contains the record count, the total size of the raw planes, the raw planes, and one
compressed frame holding the sizes of all planes followed by the remaining planes.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import zstandard

_COUNT_BYTES = 4
_PLANE_SIZE = np.dtype("<u4")
# Planes of at least this size justify the code table overhead of a separate compressed block.
_MIN_SEPARATE_BLOCK_BYTES = 256
# A plane is stored raw unless a sample of its leading bytes compresses to below this ratio.
_PROBE_BYTES = 2**14
_MAX_COMPRESSED_RATIO = 0.8
_SMALL_INT_DTYPE = np.dtype("<u2")
# Sentinel in the small-integer array, replaced by the next large value when decoding.
_OVERFLOW_MARKER = np.iinfo(_SMALL_INT_DTYPE).max


class Records:
    """Columnar records with one array per field, faster to process than a structured array."""

    def __init__(self, columns: Iterable[np.ndarray], dtype: np.dtype):
        self.dtype, self._columns = dtype, {}
        for name, values in zip(dtype.names, columns, strict=True):
            self[name] = values

    @classmethod
    def joined(cls, parts: Sequence["Records"]) -> "Records":
        """Concatenate one or more sets of records in order."""
        dtype = parts[0].dtype
        return cls(
            (np.concatenate([part[name] for part in parts]) for name in dtype.names),
            dtype,
        )

    def __len__(self) -> int:
        return len(self[self.dtype.names[0]])

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def __setitem__(self, name: str, values: np.ndarray) -> None:
        self._columns[name] = np.asarray(values, self.dtype[name])

    def take(self, rows: np.ndarray) -> "Records":
        """Return a copy of the records at the given row indices."""
        return Records(
            (values.take(rows) for values in self._columns.values()), self.dtype
        )

    def tolist(self) -> list[tuple]:
        """Return the records as tuples of Python numbers."""
        return list(
            zip(*(values.tolist() for values in self._columns.values()), strict=True)
        )


def pack(records: Records | np.ndarray, start_indices: Sequence[int]) -> list[bytes]:
    """Serialize each slice of ``records`` that begins at one of ``start_indices``."""
    bounds = np.append(start_indices, len(records))
    encoded = [
        plane
        for name in records.dtype.names
        for plane in _planes(records[name], bounds)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    planes = [plane.data for plane, _ in encoded]
    offsets = np.stack([plane_offsets for _, plane_offsets in encoded], axis=1)
    compressible = [_is_compressible(plane, compressor) for plane in planes]
    sizes = np.diff(offsets, axis=0)
    headers = np.hstack(
        [sizes * compressible, sizes * np.logical_not(compressible)]
    ).astype(_PLANE_SIZE)
    for header, (starts, ends) in zip(headers, pairwise(offsets.tolist()), strict=True):
        raw, payload = [], [header.tobytes()]
        for plane, start, end, should_compress in zip(
            planes, starts, ends, compressible, strict=True
        ):
            (payload if should_compress else raw).append(plane[start:end])
        counts = (
            n.to_bytes(_COUNT_BYTES) for n in (ends[0] - starts[0], sum(map(len, raw)))
        )
        packed.append(b"".join([*counts, *raw, *_compress_frame(payload, compressor)]))
    return packed


def record_count(packed: bytes) -> int:
    """Return the number of records in a packed value."""
    return int.from_bytes(packed[:_COUNT_BYTES])


def unpack(packed: Iterable[bytes], record: np.dtype) -> Records:
    """Deserialize packed values and concatenate their records in order."""
    field_dtypes = [record[name] for name in record.names]
    planes = [[] for dtype in field_dtypes for _ in range(_plane_count(dtype))]
    decompressor = zstandard.ZstdDecompressor()
    for value in map(memoryview, packed):
        raw_size = int.from_bytes(value[_COUNT_BYTES : 2 * _COUNT_BYTES])
        raw = value[2 * _COUNT_BYTES :]
        payload = memoryview(decompressor.decompress(raw[raw_size:]))
        header = np.frombuffer(payload, _PLANE_SIZE, 2 * len(planes)).reshape(2, -1)
        for buffer, sizes in zip(
            (payload[header.nbytes :], raw), header.tolist(), strict=True
        ):
            for plane, size, end in zip(planes, sizes, accumulate(sizes), strict=True):
                if size:
                    plane.append(buffer[end - size : end])
    plane_iter = (np.frombuffer(b"".join(plane), np.uint8) for plane in planes)
    return Records([_field(plane_iter, dtype) for dtype in field_dtypes], record)


def _is_compressible(plane: memoryview, compressor: zstandard.ZstdCompressor) -> bool:
    sample = plane[:_PROBE_BYTES]
    return len(compressor.compress(sample)) < _MAX_COMPRESSED_RATIO * len(sample)


def _compress_frame(
    planes: Sequence, compressor: zstandard.ZstdCompressor
) -> Iterator[bytes]:
    stream = compressor.compressobj(sum(map(len, planes)))
    for plane in planes:
        yield stream.compress(plane)
        if len(plane) >= _MIN_SEPARATE_BLOCK_BYTES:
            yield stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    yield stream.flush()


def _plane_count(kind: np.dtype) -> int:
    return _SMALL_INT_DTYPE.itemsize + 1 if kind.itemsize == 8 else kind.itemsize


def _planes(
    values: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte plane of a field with the byte offsets of the records at ``bounds``."""
    values = values.view(f"<u{values.itemsize}")
    if values.itemsize == 8:
        small_values = values.astype(_SMALL_INT_DTYPE)
        overflow_rows = np.flatnonzero(values >= _OVERFLOW_MARKER)
        small_values[overflow_rows] = _OVERFLOW_MARKER
        yield from _planes(small_values, bounds)
        yield values.take(overflow_rows).view(np.uint8), 8 * np.searchsorted(
            overflow_rows, bounds
        )
    else:
        for byte_idx in range(values.itemsize):
            yield (values >> 8 * byte_idx).astype(np.uint8), bounds


def _field(planes: Iterator[np.ndarray], kind: np.dtype) -> np.ndarray:
    """Decode the next field from ``planes``. This is the inverse of :func:`_planes`."""
    if kind.itemsize == 8:
        small_values = _field(planes, _SMALL_INT_DTYPE)
        values = small_values.astype("<u8")
        values[np.flatnonzero(small_values == _OVERFLOW_MARKER)] = next(planes).view(
            "<u8"
        )
    else:
        values = next(planes).astype(f"<u{kind.itemsize}")
        for byte_idx in range(1, kind.itemsize):
            values |= np.left_shift(next(planes), 8 * byte_idx, dtype=values.dtype)
    return values.view(kind)

"""Token file format: independent zstandard frames, a document index and a trailing seek table.

Files follow the zstandard seekable format, so ``zstd -d`` outputs the raw token ids. The layout is:

* data frames containing little-endian token ids;
* a skippable frame with the token id width in bytes, and each document's id and token count;
* a skippable frame with the seek table, which records the compressed size, decompressed size and
  checksum of every preceding frame, followed by the frame count and a magic number.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from rosterloom.llm.tokens import ID_TYPE

# The seek table and footer magic numbers are fixed by the format; the index one is our choice.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_INDEX_MAGIC = 0x184D2A50

_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_INDEX_HEADER = struct.Struct("<IB")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class Writer:
    """Streaming token file writer that keeps only the current frame and the index in memory."""

    def __init__(
        self, stream: BinaryIO, id_bytes: int, frame_bytes: int, level: int
    ) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Append a document, starting a new frame unless it fits entirely in the current one."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        for start in range(0, len(content), self._frame_bytes):
            chunk = content[start : start + self._frame_bytes]
            if len(self._pending) + len(chunk) > self._frame_bytes:
                self._end_frame()
            self._pending += chunk
        self.documents.append((doc_id, len(token_ids)))
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the last frame, the index and the seek table."""
        self._end_frame()
        entries = np.array(self.documents, _INDEX_ENTRY).tobytes()
        header = _INDEX_HEADER.pack(_checksum(entries, self._id_bytes), self._id_bytes)
        self._write_frame(_build_skippable_frame(_INDEX_MAGIC, header + entries), b"")
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._frames, _SEEK_ENTRY).tobytes()
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _end_frame(self) -> None:
        self._write_frame(self._compressor.compress(self._pending), self._pending)
        self._pending.clear()

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class Reader:
    """Random-access token file reader that decompresses frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._size = stream.seek(0, 2)
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = self._size - _FOOTER.size
        n_frames, _, magic = _FOOTER.unpack(self._read(table_end, self._size))
        if magic != _FOOTER_MAGIC or not n_frames:
            raise CorruptFileError("the seek table is missing")
        seek_table = self._read(table_end - n_frames * _SEEK_ENTRY.itemsize, table_end)
        self._frames = np.frombuffer(seek_table, _SEEK_ENTRY)
        self._stored_at, self._plain_at = (
            _cumulative_offsets(self._frames[field]) for field in ("stored", "plain")
        )

        index = self._read(
            self._stored_at[-2] + _SKIPPABLE_HEADER.size, self._stored_at[-1]
        )
        checksum, self._id_bytes = _INDEX_HEADER.unpack_from(index)
        if checksum != _checksum(index[_INDEX_HEADER.size :], self._id_bytes):
            raise CorruptFileError("the document index does not match its checksum")
        entries = np.frombuffer(index, _INDEX_ENTRY, offset=_INDEX_HEADER.size)
        self.doc_ids = entries["doc_id"].copy()
        self.token_offsets = _cumulative_offsets(entries["n_tokens"])

    def documents(self, positions: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield token ids for documents at ascending index positions, reading only their frames."""
        cached_frame_idx, decompressed = -1, b""
        for position in positions:
            start, end = (
                self.token_offsets[position : position + 2] * self._id_bytes
            ).tolist()
            content = bytearray()
            while (offset := start + len(content)) < end:
                frame_idx = self._plain_at.searchsorted(offset, "right") - 1
                if frame_idx != cached_frame_idx:
                    cached_frame_idx = frame_idx
                    decompressed = self._decompress(frame_idx)
                content += decompressed[
                    offset - self._plain_at[frame_idx] : end - self._plain_at[frame_idx]
                ]
            yield np.frombuffer(content, f"<u{self._id_bytes}").astype(ID_TYPE)

    def _decompress(self, frame: int) -> bytes:
        _, expected_size, expected_checksum = self._frames[frame]
        try:
            decompressed = self._decompressor.decompress(
                self._read(*self._stored_at[frame : frame + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        if (len(decompressed), _checksum(decompressed)) != (
            expected_size,
            expected_checksum,
        ):
            raise CorruptFileError(f"frame {frame} does not match its checksum")
        return decompressed

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self._size:
            raise CorruptFileError("the file is shorter than its seek table says")
        self._stream.seek(start)
        return self._stream.read(end - start)


def _checksum(content: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(content, seed) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _cumulative_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

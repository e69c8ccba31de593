"""Token files in the Zstandard seekable format, with one independent frame per document.

All numbers are little-endian::

    frame of document 0 ... frame of document n - 1     ids as unsigned 16- or 32-bit integers
    skippable frame: the directory                      per document: id, has_id, bytes per token
    skippable frame: the seek table                     per frame: stored size, raw size, checksum

The checksum is the low 32 bits of the XXH64 of the frame's uncompressed content. Any Zstandard tool
can decompress the file to raw token ids. The trailing metadata lets a reader fetch and verify each
document independently.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts of the Zstandard seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

_DIRECTORY_MAGIC = 0x184D2A50
_DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("width", "u1")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or a frame fails checksum verification."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class TokenFileWriter:
    """Appends documents to a binary stream. The file is valid once `finish` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 1) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._directory: list[tuple[int, bool, int]] = []

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append a document's token ids as one compressed frame."""
        bytes_per_token = 2 if token_ids.max(initial=0) < 2**16 else 4
        content = token_ids.astype(f"<u{bytes_per_token}").tobytes()
        self._append(self._compressor.compress(content), content)
        self._directory.append((doc_id or 0, doc_id is not None, bytes_per_token))

    def finish(self) -> None:
        """Write the directory and its checksum, followed by the seek table."""
        directory = np.array(self._directory, _DIRECTORY_ENTRY_DTYPE).tobytes()
        directory += struct.pack("<I", _checksum(directory))
        self._append(_build_skippable_frame(_DIRECTORY_MAGIC, directory), b"")
        seek_table = np.array(self._frames, _SEEK_ENTRY_DTYPE).tobytes()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )


class TokenFileReader:
    """Random access to a token file. Opening it reads only the seek table and the directory.

    ``doc_ids``, ``has_id`` and ``lengths`` (in tokens) describe the frames in file order.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        footer = self._at(footer_start, struct.calcsize(_FOOTER_FORMAT))
        num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptTokenFileError("The file doesn't end in a seek table")
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._at(footer_start - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._starts = (
            np.cumsum(self._frames["stored"], dtype=np.int64) - self._frames["stored"]
        )

        payload = self._stored(num_frames - 1)[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        if payload[-4:] != struct.pack("<I", _checksum(payload[:-4])):
            raise CorruptTokenFileError("The directory doesn't match its checksum")
        directory = np.frombuffer(payload[:-4], _DIRECTORY_ENTRY_DTYPE)
        self.doc_ids = directory["doc_id"]
        self.has_id = directory["has_id"]
        self.lengths = self._frames["size"][:-1].astype(np.int64) // directory["width"]

    def _at(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("The file is cut off")
        self._stream.seek(offset)
        return self._stream.read(size)

    def _stored(self, frame_index: int) -> bytes:
        return self._at(
            int(self._starts[frame_index]), int(self._frames["stored"][frame_index])
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Read one document's token ids as uint32, verifying them against the seek table."""
        try:
            content = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"Frame {frame_index} can't be decompressed"
            ) from error
        _, size, checksum = self._frames[frame_index].item()
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptTokenFileError(
                f"Frame {frame_index} doesn't match its checksum"
            )
        is_uint16 = size == 2 * self.lengths[frame_index]
        return np.frombuffer(content, "<u2" if is_uint16 else "<u4").astype("<u4")

"""The file format of a token shard.

Token ids are split into fixed-size blocks. Each block is transposed into four byte planes, least
significant first, and each plane is compressed separately with Zstandard: the high planes are
nearly constant, so they take almost no space. A file is little-endian and contains, in order:

- the compressed planes of every block;
- the chunk index: each plane's start offset and the last one's end offset, as 64-bit integers;
- one ``DOCUMENT_DTYPE`` record for each document;
- a trailer: the ids per block and the block and document counts, as 64-bit integers, and ``MAGIC``.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from pedalpost.llm.batches import sizes_to_offsets

MAGIC = b"IDPLANE1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_BYTE_PLANES = 4
_TRAILER_FORMAT = "<3q8s"


class ShardWriter:
    """Appends documents to a stream, buffering less than one block of ids."""

    def __init__(self, stream: BinaryIO, block_ids: int):
        self._stream, self._block_ids = stream, block_ids
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, "<u4")
        self._plane_sizes: list[int] = []
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and all their token ids."""
        self._documents.append(documents)
        self._waiting = np.concatenate([self._waiting, ids.astype("<u4")])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> np.ndarray:
        """Write the last block, indexes and trailer, and return all ``DOCUMENT_DTYPE`` records."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        n_blocks = len(self._plane_sizes) // _BYTE_PLANES
        self._stream.write(sizes_to_offsets(self._plane_sizes).astype("<i8").tobytes())
        self._stream.write(documents.tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, self._block_ids, n_blocks, len(documents), MAGIC
            )
        )
        return documents

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        for plane in block.view(np.uint8).reshape(-1, _BYTE_PLANES).T:
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._plane_sizes.append(len(frame))


class ShardReader:
    """Reads any range of a shard's ids, decompressing only the blocks that overlap it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        stream.seek(-trailer_size, 2)
        self.block_ids, n_blocks, n_documents, magic = struct.unpack(
            _TRAILER_FORMAT, stream.read(trailer_size)
        )
        if magic != MAGIC:
            raise ValueError("not a token shard, or one that was cut short")
        index_size = 8 * (_BYTE_PLANES * n_blocks + 1)
        records_size = DOCUMENT_DTYPE.itemsize * n_documents
        stream.seek(-(index_size + records_size + trailer_size), 2)
        self._plane_offsets = np.frombuffer(stream.read(index_size), "<i8")
        self.documents = np.frombuffer(stream.read(records_size), DOCUMENT_DTYPE)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, relative to this shard."""
        block_indices = range(start // self.block_ids, -(-stop // self.block_ids))
        ids = np.concatenate([np.empty(0, "<u4"), *map(self._block, block_indices)])
        return ids[start % self.block_ids :][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        offsets = self._plane_offsets[_BYTE_PLANES * block_index :][: _BYTE_PLANES + 1]
        self._stream.seek(offsets[0])
        frames = [self._stream.read(size) for size in np.diff(offsets).tolist()]
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return np.column_stack(planes).view("<u4").ravel()

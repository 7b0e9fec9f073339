"""A file format that bit-packs token ids at the minimum width for the vocabulary.

All numbers are little-endian. File layout, in order:

    blocks            BLOCK_IDS ids each (the last may have fewer), least significant bit first
    block offsets     int64, byte offset of each block, followed by the end of the last block
    document ids      int64, ascending
    document offsets  int64, token offset of each document, followed by the total token count
    footer            see _FOOTER

Any range of ids can therefore be fetched with a single read of the blocks it overlaps.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import sizes_to_offsets

BLOCK_IDS = 1 << 14

# Bit width, ids per block, block count, document count, leading null doc id count, magic bytes.
_FOOTER = struct.Struct("<IIqqq8s")
_MAGIC_BYTES = b"WLTOKEN1"


def required_bit_width(max_id: int) -> int:
    """Return the minimum bit width that can represent every id up to ``max_id``."""
    return max(max_id.bit_length(), 1)


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ``ids`` contiguously using ``bit_width`` bits each (1 to 32)."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit into {bit_width} bits")
    # Eight ids fill exactly ``bit_width`` bytes, so each slot has the same offset in every group.
    groups = np.pad(ids, (0, -len(ids) % 8)).astype("<u8").reshape(-1, 8)
    packed = np.zeros((len(groups), bit_width + 8), np.uint8)
    for slot in range(8):
        byte, shift = divmod(slot * bit_width, 8)
        packed[:, byte : byte + 8].view("<u8")[:, 0] |= groups[:, slot] << np.uint64(
            shift
        )
    return packed[:, :bit_width].tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from ``data`` produced by ``pack_bits``."""
    padded = data + bytes(bit_width + 8)
    ids = np.empty((-(-count // 8), 8), "<u4")
    for slot in range(8):
        byte, shift = divmod(slot * bit_width, 8)
        words = np.ndarray(len(ids), "<u8", padded, byte, (bit_width,))
        ids[:, slot] = (words >> np.uint64(shift)) & np.uint64((1 << bit_width) - 1)
    return ids.ravel()[:count]


class TokenFileWriter:
    """Writes documents to a stream, buffering only the index and one partial block."""

    def __init__(self, stream: BinaryIO, bit_width: int):
        self._stream, self._bits = stream, bit_width
        self._pending = np.empty(0, np.uint32)
        self._block_offsets = [0]
        self._doc_ids: list[pa.Array] = []
        self._lengths = [np.empty(0, np.int64)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, which must be sorted by ascending document id with nulls first."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= BLOCK_IDS:
            self._write_block()

    def finish(self) -> tuple[pa.ChunkedArray, int]:
        """Write the last block, index and footer, and return the document ids and token count."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        offsets = sizes_to_offsets(np.concatenate(self._lengths))
        index = np.concatenate(
            [self._block_offsets, doc_ids.fill_null(0).to_numpy(), offsets]
        )
        counts = (len(self._block_offsets) - 1, len(doc_ids), doc_ids.null_count)
        self._stream.write(index.astype("<i8").tobytes())
        self._stream.write(_FOOTER.pack(self._bits, BLOCK_IDS, *counts, _MAGIC_BYTES))
        return doc_ids, int(offsets[-1])

    def _write_block(self) -> None:
        block = pack_bits(self._pending[:BLOCK_IDS], self._bits)
        self._pending = self._pending[BLOCK_IDS:]
        self._stream.write(block)
        self._block_offsets.append(self._block_offsets[-1] + len(block))


class TokenFile:
    """Random-access token file reader for Spark tasks and training data loaders."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = max(source.size() - _FOOTER.size, 0)
        footer = source.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token file")
        self.bits, self._block_ids, num_blocks, num_docs, null_count, _ = (
            _FOOTER.unpack(footer)
        )
        index_bytes = 8 * (num_blocks + 2 * num_docs + 2)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._block_offsets, doc_ids, self.offsets = np.split(
            index, [num_blocks + 1, -num_docs - 1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < null_count)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from position ``start`` to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has {self.offsets[-1]} ids")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        start_byte, stop_byte = self._block_offsets[[start_block, stop_block]].tolist()
        token_offset = start_block * self._block_ids
        data = self._source.read_at(stop_byte - start_byte, start_byte)
        return unpack_bits(data, self.bits, stop - token_offset)[start - token_offset :]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        null_count = self.doc_ids.null_count
        doc_index = null_count + int(
            np.searchsorted(self.doc_ids[null_count:].to_numpy(), doc_id)
        )
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index].as_py() != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.offsets[doc_index], self.offsets[doc_index + 1])

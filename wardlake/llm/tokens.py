"""Encode texts with a ``tokenizers`` vocabulary, caching the ids of each distinct pre-token.

Byte-level and word-level BPE never merge a visible character with a following space or newline,
nor a letter with a following period or comma. A text can therefore be split into pre-tokens at
those boundaries and their ids concatenated. Most pre-tokens in a corpus are duplicates, which
makes this several times faster than encoding whole texts, with the same result.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlake.llm.arrays import from_lists, sizes_to_offsets
from wardlake.llm.tasks import release_memory, get_stage_cache

# Target text size per encode call. Each call scans the whole cache, so batching amortises the cost.
ENCODE_BYTES = 4 << 20

# Per-worker memory limit for the pre-token cache.
MEMO_BYTES = 64 << 20

# The cache is stored in blocks of at least this size, so an append never copies all of it.
_BLOCK_BYTES = 1 << 20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema([("pre_token", pa.string()), ("ids", _ID_LIST_TYPE)])
_WORD_BATCH_SIZE = 1024
_MULTIBYTE_WHITESPACE = [
    chr(point).encode() for point in range(0x80, 0x3001) if chr(point).isspace()
]
_PROBE_TEXT = "It's  a\n\n test, e.g. of 1234 in the café  \t? \nEnd.\n\n "


class EncodedBatch(NamedTuple):
    """Pre-tokens and their ids for a batch. Text i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    pre_tokens: pa.Array
    ids: pa.ListArray
    offsets: np.ndarray


class Encoder:
    """A tokenizer that caches the ids of pre-tokens seen in the current stage."""

    def __init__(self, definition: str):
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def respects_cuts(self) -> bool:
        """Return whether pre-tokenization preserves the ids of a probe text and the added tokens."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added_tokens)])
        return (
            self.encode(probes).ids.flatten().equals(self._tokenize(probes).flatten())
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode ``texts``, which must not contain nulls."""
        pre_tokens, offsets = _pre_tokenize(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        release_memory()
        return EncodedBatch(pre_tokens, ids, offsets)

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Append ``end_id`` to each text's ids, and return the flat ids and per-text lengths."""
        encoded = self.encode(texts)
        ids, id_offsets = from_lists(encoded.ids)
        offsets = id_offsets[encoded.offsets]
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    @property
    def _memo(self) -> list[pa.RecordBatch]:
        return get_stage_cache().setdefault(self, [])

    def _ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Look up the ids of distinct pre-tokens, tokenizing and caching any misses."""
        cache = pa.Table.from_batches(self._memo, _CACHE_SCHEMA)
        matches = pc.index_in(cache["pre_token"], value_set=pre_tokens)
        cached_ids = cache["ids"].filter(matches.is_valid())
        indices = np.full(len(pre_tokens), -1)
        indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        is_miss = indices < 0
        misses = pre_tokens.filter(is_miss)
        indices[is_miss] = len(cached_ids) + np.arange(len(misses))
        new_ids = self._tokenize(misses)
        self._remember(pa.record_batch([misses, new_ids], _CACHE_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(indices)

    def _remember(self, block: pa.RecordBatch) -> None:
        """Add a block to the cache. When full, evict the newer half, which holds rarer words."""
        if self._memo and self._memo[-1].nbytes < _BLOCK_BYTES:
            block = pa.concat_batches([self._memo.pop(), block])
        self._memo.append(block)
        while sum(cached_block.nbytes for cached_block in self._memo) > MEMO_BYTES:
            del self._memo[len(self._memo) // 2 :]

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _WORD_BATCH_SIZE):
            batch = texts[start : start + _WORD_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def _get_shared_encoder(definition: str) -> Encoder:
    return Encoder(definition)


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so executors don't need the file."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file from ``folder``, by default ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if the vocabulary's tokens can span pre-token boundaries.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        vocabulary = cls(path.read_text("utf-8"))
        if not vocabulary.encoder().respects_cuts():
            raise ValueError(
                f"{path} does not encode a word the same wherever it stands"
            )
        return vocabulary

    def encoder(self) -> Encoder:
        """Return the process-wide encoder, whose cache is reused across tasks."""
        return _get_shared_encoder(self.definition)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into a flat array of pre-tokens, and return it with per-text offsets."""
    encoded = texts.cast(pa.binary()).to_pylist()
    content = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = sizes_to_offsets(np.array([len(text) for text in encoded], int))
    before, after = content[:-1], content[1:]

    is_whitespace = (after == ord(" ")) | (after == ord("\n"))
    is_punctuation = (after == ord(".")) | (after == ord(","))
    follows_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (is_whitespace & (before > ord(" "))) | (
        is_punctuation & follows_letter
    )

    # Never split a run of whitespace, even if it starts with a multibyte space.
    candidates = np.flatnonzero(is_whitespace & (before >= 0x80)) + 1
    preceding_bytes = [content.take(candidates - lag, mode="clip") for lag in (1, 2, 3)]
    for space in _MULTIBYTE_WHITESPACE:
        matches = [
            actual == expected
            for actual, expected in zip(preceding_bytes, reversed(space))
        ]
        is_boundary[candidates[np.logical_and.reduce(matches)]] = False
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
    return pa.Array.from_buffers(
        pa.string(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, text_offsets)

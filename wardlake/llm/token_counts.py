"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are short runs of pre-tokens. A node stores the
character and token counts of its subtree, so the root holds the document totals and the leaf for
a position is found by descending the tree. An edit re-encodes only the leaves it overlaps, plus
those of the adjacent characters, since it may merge or split their pre-tokens. The ancestor sums
are then updated.

A tree is two arrays in heap order: the root is at 1, and node i has the children 2i and 2i + 1.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, transform

from wardlake.llm.arrays import from_lists, sizes_to_offsets, to_lists, to_structs
from wardlake.llm.tasks import map_texts
from wardlake.llm.tokens import ENCODE_BYTES, Vocabulary
from wardlake.sources.schemas import to_ddl

# Pre-tokens per new leaf, and the limit above which edited leaves trigger a tree rebuild.
LEAF_PRE_TOKENS = 16
MAX_LEAF_PRE_TOKENS = 128

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDITS_SCHEMA = "array<struct<start: long, end: long, text: string>>"
_EDIT_RESULT_FIELDS = {
    "text": "string",
    "token_tree": _TREE_SCHEMA,
    "tokens_added": "long",
    "recoded_chars": "long",
}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` columns computed from each document's ``text``.

    Store the tree with the text to update the count after edits. A null text has zero tokens.
    Existing columns with these two names are overwritten; all others are preserved.
    """
    tree = map_texts(
        partial(_build_serialized_trees, vocabulary),
        _TREE_SCHEMA,
        "text",
        slice_bytes=ENCODE_BYTES,
    )
    return docs.withColumns({"token_tree": tree, "n_tokens": _root_token_count(tree)})


def apply_edits(
    docs: DataFrame,
    edits: Column | str,
    vocabulary: Vocabulary,
    tree: str | None = "token_tree",
) -> DataFrame:
    """Apply edits to each document's ``text`` and update its ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of structs, applied in order. Each replaces the code point range
    ``[start, end)`` of the previous edit's result with its ``text``. Positions are clamped to the
    document, and an end that is null or before the start makes the edit an insertion. Null texts
    are treated as empty, and edits with a null start are skipped. ``tokens_added`` is the change
    in token count, and ``recoded_chars`` is the number of characters re-encoded to compute it.

    ``tree`` names the column of stored trees. A tree that is null or doesn't match its text's
    length is rebuilt first. Pass None to build all trees here, which saves a separate pass over
    documents that were never counted.
    """
    fields = ("start", "end", "text")
    normalized_edits = transform(
        edits, lambda edit: struct(*(edit[name] for name in fields))
    )
    result = map_texts(
        partial(_edit_batch, vocabulary),
        to_ddl(_EDIT_RESULT_FIELDS),
        "text",
        tree or lit(None).cast(_TREE_SCHEMA),
        normalized_edits.cast(_EDITS_SCHEMA),
        slice_bytes=ENCODE_BYTES,
    )
    columns = {name: result[name] for name in _EDIT_RESULT_FIELDS}
    return docs.withColumns(
        {**columns, "n_tokens": _root_token_count(result["token_tree"])}
    )


class TokenTree:
    """Segment tree for one document. ``sums`` has a row each for character and token counts."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self._stale: set[int] = set()

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from the columns of ``leaves``, zero-padded to a power of two."""
        level = np.zeros((2, 1 << max(leaves.shape[1] - 1, 0).bit_length()), np.int32)
        level[:, : leaves.shape[1]] = leaves
        levels = [level]
        while level.shape[1] > 1:
            levels.append(level := level[:, ::2] + level[:, 1::2])
        return cls(np.concatenate([np.zeros_like(level), *reversed(levels)], axis=1))

    @property
    def count(self) -> int:
        """The document's token count. Only valid when no leaf is stale."""
        return int(self.sums[1, 1])

    def replace(self, start: int, end: int, length: int) -> None:
        """Record that ``length`` characters replace a range, and mark the affected leaves stale."""
        first = self._leaf_at(start - 1)
        last = self._leaf_at(end)
        chars = self.sums[0]
        chars[first] = chars[first : last + 1].sum() + length - (end - start)
        chars[first + 1 : last + 1] = 0
        self._stale.update(range(first, last + 1))
        self._sum_above(first, last)

    def stale_regions(self) -> Iterator[tuple[range, slice]]:
        """Yield each contiguous run of stale leaves with the character span it covers."""
        for _, run in groupby(
            enumerate(sorted(self._stale)), lambda pair: pair[1] - pair[0]
        ):
            nodes = [node for _, node in run]
            start = self._chars_before(nodes[0])
            yield range(nodes[0], nodes[-1] + 1), slice(
                start, start + self.sums[0, nodes].sum()
            )

    def refresh(self, regions: list[tuple[range, np.ndarray]]) -> None:
        """Distribute each stale region's new pre-tokens over its leaves, or rebuild on overflow."""
        self._stale.clear()
        if any(
            sizes.shape[1] > MAX_LEAF_PRE_TOKENS * len(nodes)
            for nodes, sizes in regions
        ):
            parts, cursor = [], self.sums.shape[1] // 2
            for nodes, sizes in regions:
                parts += [self.sums[:, cursor : nodes.start], _build_leaves(sizes)]
                cursor = nodes.stop
            leaves = np.concatenate([*parts, self.sums[:, cursor:]], axis=1)
            self.sums = TokenTree.over(leaves[:, leaves[0] > 0]).sums
            return
        for nodes, sizes in regions:
            self.sums[:, nodes.start : nodes.stop] = _build_leaves(sizes, len(nodes))
            self._sum_above(nodes[0], nodes[-1])

    def _leaf_at(self, position: int) -> int:
        """Return the leaf containing ``position``, clamped to the document."""
        chars, node = self.sums[0], 1
        position = max(min(position, chars[1] - 1), 0)
        while 2 * node < len(chars):
            node *= 2
            if position >= chars[node]:
                position -= chars[node]
                node += 1
        return node

    def _chars_before(self, node: int) -> int:
        path = (node >> level for level in range(node.bit_length() - 1))
        return sum(self.sums[0, ancestor - 1] for ancestor in path if ancestor % 2)

    def _sum_above(self, first: int, last: int) -> None:
        chars, tokens = self.sums
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                chars[node] = chars[2 * node] + chars[2 * node + 1]
                tokens[node] = tokens[2 * node] + tokens[2 * node + 1]


def _root_token_count(tree: Column) -> Column:
    return tree["tokens"][1].cast("long")


def _measure_pre_tokens(vocabulary: Vocabulary, texts: pa.Array) -> list[np.ndarray]:
    """Return an array of character and token counts per text, with one column per pre-token."""
    encoded = vocabulary.encoder().encode(texts)
    sizes = np.array([pc.utf8_length(encoded.pre_tokens), encoded.ids.value_lengths()])
    return np.split(sizes, encoded.offsets[1:], axis=1)[:-1]


def _build_leaves(
    pre_token_sizes: np.ndarray, num_leaves: int | None = None
) -> np.ndarray:
    """Sum pre-token sizes evenly into ``num_leaves`` leaves, or as many as needed if None."""
    num_pre_tokens = pre_token_sizes.shape[1]
    step = LEAF_PRE_TOKENS if num_leaves is None else num_pre_tokens // num_leaves + 1
    leaf_sums = np.add.reduceat(
        pre_token_sizes, np.arange(0, num_pre_tokens, step), axis=1
    )
    leaves = np.zeros((2, num_leaves or leaf_sums.shape[1]), np.int32)
    leaves[:, : leaf_sums.shape[1]] = leaf_sums
    return leaves


def _serialize_trees(trees: list[TokenTree]) -> pa.Array:
    offsets = sizes_to_offsets(np.array([tree.sums.shape[1] for tree in trees]))
    chars, tokens = np.concatenate([tree.sums for tree in trees], axis=1)
    return to_structs(chars=to_lists(chars, offsets), tokens=to_lists(tokens, offsets))


def _build_trees(vocabulary: Vocabulary, texts: pa.Array) -> list[TokenTree]:
    return [
        TokenTree.over(_build_leaves(sizes))
        for sizes in _measure_pre_tokens(vocabulary, texts)
    ]


def _restore_trees(
    vocabulary: Vocabulary, texts: pa.Array, stored: pa.Array
) -> list[TokenTree]:
    (chars, offsets), (tokens, _) = map(from_lists, stored.flatten())
    all_sums = np.split(np.array([chars, tokens]), offsets[1:-1], axis=1)
    lengths = pc.utf8_length(texts).to_pylist()
    valid_mask = np.array(
        [sums[0, 1:2].tolist() == [length] for sums, length in zip(all_sums, lengths)]
    )
    rebuilt = iter(_build_trees(vocabulary, texts.filter(~valid_mask)))
    return [
        TokenTree(sums) if is_valid else next(rebuilt)
        for sums, is_valid in zip(all_sums, valid_mask)
    ]


def _build_serialized_trees(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return _serialize_trees(_build_trees(vocabulary, texts))


def _edit_batch(
    vocabulary: Vocabulary, texts: pa.Array, stored: pa.Array, edits: pa.Array
) -> pa.Array:
    """Apply all edits first, so that the stale regions of a batch are encoded together."""
    trees = _restore_trees(vocabulary, texts, stored)
    counts_before = np.array([tree.count for tree in trees])
    edited_texts = list(
        map(_edit_document, texts.to_pylist(), trees, edits.to_pylist())
    )
    regions = [list(tree.stale_regions()) for tree in trees]
    stale_texts = [
        [text[span] for _, span in doc_regions]
        for text, doc_regions in zip(edited_texts, regions)
    ]
    fragments = pa.array(
        [fragment for doc_fragments in stale_texts for fragment in doc_fragments],
        pa.string(),
    )
    new_sizes = iter(_measure_pre_tokens(vocabulary, fragments))
    for tree, doc_regions in zip(trees, regions):
        tree.refresh([(nodes, next(new_sizes)) for nodes, _ in doc_regions])
    return to_structs(
        text=pa.array(edited_texts, pa.string()),
        token_tree=_serialize_trees(trees),
        tokens_added=np.array([tree.count for tree in trees]) - counts_before,
        recoded_chars=np.array(
            [sum(map(len, doc_fragments)) for doc_fragments in stale_texts]
        ),
    )


def _edit_document(text: str, tree: TokenTree, edits: list[dict] | None) -> str:
    for edit in edits or []:
        if edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            tree.replace(start, end, len(edit["text"] or ""))
            text = text[:start] + (edit["text"] or "") + text[end:]
    return text

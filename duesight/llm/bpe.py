"""Byte-pair encoding and decoding of whole texts.

A vocabulary file of the ``tokenizers`` JSON format is read; nothing is trained.
Texts are split into pieces by the vocabulary's pattern, and each piece's bytes
are merged with a segment tree over the ranks of adjacent pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from duesight.llm.word_arrays import text_slices

#: How byte-level vocabularies split text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Memory for chunks of text whose ids a Python worker remembers.
REMEMBERED_BYTES = 112 << 20

#: Bytes of text whose results are handed over at a time.
BATCH_BYTES = 4 << 20

#: White space of Unicode, which the pattern's \\s means.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: Cuts text at white space only, where pieces always end too. A chunk's pieces
#: don't depend on its surroundings, so chunks can be remembered whole.
CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Beyond every key of a pair.
_NONE = 1 << 100


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def merge_pairs(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """Apply ``merges`` until no adjacent pair of ``symbols`` can be merged.

    ``merges`` maps a pair, as ``left << 17 | right``, to ``rank << 17 | merged``.
    Leaf i of the segment tree holds that value of symbol i and its right
    neighbour, made unique by its place, so the root is the leftmost pair of
    lowest rank. A merge changes three leaves and the nodes above them.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    find = merges.get
    tree = [_NONE] * (2 * n)
    for i in range(n - 1):
        if found := find(symbols[i] << 17 | symbols[i + 1]):
            tree[n + i] = found * n + i
    for k in range(n - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    symbols = [*symbols, -1]
    right, left = list(range(1, n + 2)), list(range(-1, n))
    while (least := tree[1]) != _NONE:
        value, i = divmod(least, n)
        j = right[i]
        after, before = right[j], left[i]
        symbols[i] = merged = value & 0x1FFFF
        symbols[j] = -1
        right[i], left[after] = after, i
        changed = [(j, _NONE)]
        found = after < n and find(merged << 17 | symbols[after])
        changed.append((i, found * n + i if found else _NONE))
        if before >= 0:
            found = find(symbols[before] << 17 | merged)
            changed.append((before, found * n + before if found else _NONE))
        for leaf, key in changed:
            k = n + leaf
            if tree[k] == key:
                continue
            tree[k] = key
            while k > 1:
                other = tree[k ^ 1]
                if other < key:
                    key = other
                k >>= 1
                if tree[k] == key:
                    break
                tree[k] = key
    return [s for s in symbols if s >= 0]


class BytePairCodec:
    """Encodes text to ids of a byte-level vocabulary and decodes ids to text."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the content of a byte-level BPE file."""
        spec = json.loads(vocabulary)
        model, byte = spec["model"], _byte_characters()
        ids = model["vocab"]
        self.pieces: dict[int, bytes] = {i: bytes(map(byte.__getitem__, t)) for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces |= {i: t.encode() for t, i in self.special.items()}
        self._bytes = [0] * 256
        for c, b in byte.items():
            self._bytes[b] = ids[c]
        self._pairs = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self._pairs[ids[a] << 17 | ids[b]] = rank << 17 | ids[a + b]
        self._split = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
                       if self.special else None)
        self._merged = _Merged(self._bytes, self._pairs)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; a special token's own string becomes its id."""
        merged = self._merged
        if merged.held > REMEMBERED_BYTES:
            merged.clear()
            merged.held = 0
        out: list[int] = []
        for part in self._split.split(text) if self._split else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                out.extend(chain.from_iterable(map(merged.__getitem__, CHUNKS.findall(part))))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


class _Merged(dict):
    """Ids by chunk of text, found when first asked for. Very long chunks aren't kept."""

    def __init__(self, start: list[int], merges: dict[int, int]) -> None:
        super().__init__()
        self._start, self._merges = start, merges
        self._ids = list(range(1 << 17))  # one object per id, which all chunks share
        self.held = 0

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in PIECES.findall(chunk):
            ids += merge_pairs([self._start[b] for b in piece.encode()], self._merges)
        found = tuple(map(self._ids.__getitem__, ids))
        if len(chunk) <= 64:
            self[chunk] = found
            self.held += chunk.__sizeof__() + found.__sizeof__() + 40  # and its place in the table
        return found


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """One codec per Python worker and vocabulary."""
    return BytePairCodec(vocabulary)


def read_vocabulary(path: str) -> str:
    """A vocabulary file's content, which jobs hand to their tasks (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text", ids: bool = True) -> DataFrame:
    """Encode every whole text, decode the ids again, and describe both.

    Returns one row per row of ``docs``: the id column, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256`` (of
    the decoded text) and, unless ``ids`` is false, the ids as ``token_ids``.
    Null and empty texts have no tokens; repeated rows are kept; other columns
    are ignored, whatever their names; an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
              + ", token_ids array<int>" * ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        decimal = [str(i) for i in range(max(own.pieces) + 1)]
        for batch, texts in (part for whole in batches for part in text_slices(whole, text_column, BATCH_BYTES)):
            rows, kept = [], []
            for text in texts:
                found = own.encode(text.as_py())
                rows.append((len(found), sha256(",".join(map(decimal.__getitem__, found)).encode()).hexdigest(),
                             sha256(own.decode(found).encode()).hexdigest()))
                if ids:
                    kept.append(pa.array(found, pa.int32()))
            columns = [batch.column(0), *(pa.array([r[k] for r in rows], t)
                                          for k, t in enumerate((pa.int64(), pa.string(), pa.string())))]
            names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256"]
            if ids:
                sizes = pa.array([0, *(len(k) for k in kept)], pa.int32())
                ends = pa.array(sizes.to_numpy().cumsum(), pa.int32())
                flat = pa.concat_arrays(kept) if kept else pa.array([], pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, flat))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)

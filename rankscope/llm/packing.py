"""Packing token ids into matrices for training.

Texts become byte-level BPE ids with an end-of-text id after each one. A text longer than a
row is cut into row-long segments, nothing lost. Best-fit decreasing packs the segments of some
thousand texts at a time: from the longest down, each goes into the row with the least room that
still holds it. A segment tree over the possible amounts of room finds that row.

A result row is one matrix of up to `rows` rows:

- `token_ids`: ids as little-endian 16-bit numbers, row by row; what is left of a row is filled
  with the end-of-text id.
- `cumulative_lengths`: where each segment begins in the flattened matrix, and its end. The
  filling of a row is a segment of its own.
- `positions`: 16-bit positions that start again from 0 in every segment.
- `doc_ids` and `doc_offsets`: each segment's document and first token there; null for filling.

Rules for odd input: a null text counts as an empty one, which still has its end-of-text id;
repeated rows are packed as often as they occur; an empty table gives no matrix; other columns
are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTH = 2048
ROWS = 256
TEXTS_AT_ONCE = 2_000

# Longer texts are encoded in pieces of this many characters, cut before a space.
ENCODE_CHARS = 1 << 20


class RoomTree:
    """Rows by the room they have left. `tree[node]` tells whether any amount of room below
    that node belongs to a row."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = self.leaves + room
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least `need`, and that room."""
        node = self.leaves + need
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.tree[node] = 0
            while node > 1 and not self.tree[node ^ 1]:
                node >>= 1
                self.tree[node] = 0
        return row, room


def best_fit(lengths: np.ndarray, width: int) -> list[list[int]]:
    """The segments of every row, longest segments first."""
    tree, rows = RoomTree(width), []
    for segment in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[segment])
        row, room = tree.take(length) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        if room > length:
            tree.add(room - length, row)
    return rows


def load_encoding(ranks: bytes):
    """A tiktoken encoding from a rank file, and its first free id for the end of a text."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), len(table)


def pieces_of(text: str) -> Iterator[str]:
    """A text in parts that can be encoded on their own."""
    while len(text) > ENCODE_CHARS:
        cut = text.rfind(" ", 1, ENCODE_CHARS)
        while cut > 0 and text[cut - 1].isspace():
            cut -= 1
        if cut <= 0:
            break
        yield text[:cut]
        text = text[cut:]
    yield text


def matrices(doc_ids: list, tokens: list[np.ndarray], width: int, rows: int, end: int) -> dict[str, list]:
    """Pack texts' ids into matrices; one entry a matrix in every column."""
    sizes = np.array([len(t) for t in tokens])
    counts = -(-sizes // width)
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * width
    lengths = np.minimum(width, sizes[owner] - offset)
    packed = best_fit(lengths, width)
    out = {k: [] for k in ("rows", "token_ids", "cumulative_lengths", "positions", "doc_ids", "doc_offsets")}
    for first in range(0, len(packed), rows):
        part = packed[first:first + rows]
        ids = np.full((len(part), width), end, dtype="<u2")
        positions = np.zeros((len(part), width), dtype="<u2")
        bounds, docs, offsets = [0], [], []
        for row, segments in enumerate(part):
            at = 0
            for s in segments:
                size = int(lengths[s])
                ids[row, at:at + size] = tokens[owner[s]][offset[s]:offset[s] + size]
                positions[row, at:at + size] = np.arange(size)
                at += size
                bounds.append(row * width + at)
                docs.append(doc_ids[owner[s]])
                offsets.append(int(offset[s]))
            if at < width:
                positions[row, at:] = np.arange(width - at)
                bounds.append((row + 1) * width)
                docs.append(None)
                offsets.append(None)
        for name, value in zip(out, (len(part), ids.tobytes(), bounds, positions.tobytes(), docs, offsets)):
            out[name].append(value)
    return out


def pack_documents(docs: DataFrame, rank_file: str, width: int = WIDTH, rows: int = ROWS) -> DataFrame:
    """The matrices of a table of documents. The rank file is read here and sent to the tasks;
    it must have fewer than 65,536 ids."""
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    field = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"rows int, token_ids binary, cumulative_lengths array<int>, positions binary, "
              f"doc_ids array<{field}>, doc_offsets array<int>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = load_encoding(content.value)
        for batch in batches:
            kinds = [pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(),
                     pa.list_(batch.schema.field("doc_id").type), pa.list_(pa.int32())]
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                tokens = [np.array([i for p in pieces_of(t or "") for i in encoding.encode_ordinary(p)]
                                   + [end], dtype=np.uint16) for t in part["text"].to_pylist()]
                packed = matrices(part["doc_id"].to_pylist(), tokens, width, rows, end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(packed.values(), kinds)], list(packed))

    return docs.select("doc_id", "text").mapInArrow(pack, schema)

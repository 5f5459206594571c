"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text becomes marked words: spaces turn into the marker `▁`, one goes in front, and the text
is cut before each run of markers and around line breaks, where no piece can reach across. The
distinct marked words of a few megabytes of text are sorted, which makes them a trie in depth-first
order, and each word goes on from the forward table of the prefix that it shares with the one
before.

The forward table depends on the kind of model. A unigram model keeps the best sum of piece
scores up to each character. A byte-pair model has no such sum: its pieces come from merges in
order of score. But a sequence of pieces is what the merges give exactly if every two
neighbours are, so the table keeps the one piece that ends at each character and agrees with
the piece before it. Both give the ids that the sentencepiece library gives.

Rules for odd input: a null text has null ids and decodes to null; an empty text has no ids;
characters outside the vocabulary become byte pieces. Decoding restores every text, but for
the marker character itself, which comes back as a space. Other columns are ignored, and
repeated rows are encoded alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MARK = "▁"
UNIGRAM = 1
NORMAL, USER_DEFINED, BYTE = 1, 4, 6

# How far below the lowest piece score a unigram model puts an unknown character.
UNKNOWN_PENALTY = 10.0

# Bytes of text that are encoded at once; one longer text goes alone.
CHUNK_BYTES = 3_000_000
WORDS_KEPT = 300_000
PAIRS_KEPT = 500_000


class PieceModel:
    """The pieces of a SentencePiece model file without text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is can restore it")
        usable = [(i, p) for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)]
        self.ids = {p.piece: i for i, p in usable}
        self.packed = {p.piece: np.int32(i).tobytes() for i, p in usable}
        self.scores = {p.piece: p.score for _, p in usable}
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.packed_bytes = {b: np.int32(i).tobytes() for b, i in byte_ids.items()}
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        self.longest = max(map(len, self.ids))
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        texts = {i: p.piece.replace(MARK, " ").encode() for i, p in usable}
        texts |= {i: bytes([b]) for b, i in byte_ids.items()}
        self.texts = [texts.get(i, b"") for i in range(len(proto.pieces))]
        breaks = "".join(c for c in "\n\r\t" if not any(c in p for p in self.ids))
        self.words = re.compile(rf"{MARK}*[^{MARK}{breaks}]+|{MARK}+|[{breaks or MARK}]")
        self.known: dict[str, bytes] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def merges_to(self, left: str, right: str) -> bool:
        """Whether merging the characters of `left + right` ends with these two pieces."""
        symbols, scores, border = list(left + right), self.scores, len(left)
        found = [scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
        while found and (best := max(found)) > -np.inf:
            k = found.index(best)
            if k + 1 == border:
                return False
            border -= k + 1 < border
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            del found[k]
            if k:
                found[k - 1] = scores.get(symbols[k - 1] + symbols[k], -np.inf)
            if k < len(found):
                found[k] = scores.get(symbols[k] + symbols[k + 1], -np.inf)
        return border == min(len(left), 1) and len(symbols) == border + 1

    def best_scored(self, word: str, end: int, table: list[tuple[float, str]]) -> tuple[float, str]:
        """Forward entry of a unigram model: the best score up to `end`, and its last piece."""
        starts = range(max(0, end - self.longest), end)
        return max(((table[s][0] + self.scores.get(word[s:end], self.unknown), word[s:end])
                    for s in starts if s == end - 1 or word[s:end] in self.ids), key=lambda e: e[0])

    def agreeing(self, word: str, end: int, table: list[tuple[float, str]]) -> tuple[float, str]:
        """Forward entry of a byte-pair model: the last piece of the merged prefix."""
        ids, neighbours = self.ids, self.neighbours
        for start in range(max(0, end - self.longest), end):
            piece = word[start:end]
            if piece in ids or start == end - 1:
                pair = table[start][1], piece
                fits = neighbours.get(pair)
                if fits is None:
                    fits = neighbours[pair] = self.merges_to(*pair)
                if fits:
                    return 0.0, piece
        raise ValueError(f"no piece ends at character {end} of {word!r}")

    def learn(self, words: set[str]) -> None:
        """Encode new words, in the order of their trie. Of many known words, only those that
        are needed again now stay."""
        if len(self.known) > WORDS_KEPT:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        if len(self.neighbours) > PAIRS_KEPT:
            self.neighbours.clear()
        extend = self.best_scored if self.unigram else self.agreeing
        before, table = "", [(0.0, "")]
        for word in sorted(words - self.known.keys()):
            del table[len(commonprefix((before, word))) + 1:]
            for end in range(len(table), len(word) + 1):
                table.append(extend(word, end, table))
            found, end = [], len(word)
            while end:
                piece = table[end][1]
                found.append(self.packed[piece] if piece in self.packed else
                             b"".join(map(self.packed_bytes.__getitem__, piece.encode())))
                end -= len(piece)
            self.known[word] = b"".join(reversed(found))
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of every text."""
        split = [self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(split)))
        known = self.known.__getitem__
        return [None if t is None else np.frombuffer(b"".join(map(known, words)), np.int32)
                for t, words in zip(texts, split)]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of piece ids."""
        if ids is None:
            return None
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode()


def list_column(rows: list[np.ndarray | None]) -> pa.Array:
    """Arrays of numbers, or null, as one list column."""
    offsets = np.concatenate([[0], np.cumsum([0 if r is None else len(r) for r in rows])])
    filled = [r for r in rows if r is not None and len(r)]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(np.concatenate(filled) if filled else [], pa.int32()),
        mask=pa.array([r is None for r in rows]))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about `CHUNK_BYTES` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(batch):
        before = ends[first] - sizes[first]
        last = max(int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")), first + 1)
        yield batch.slice(first, last - first)
        first = last


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id`, `piece_ids`, and `decoded`, the text made from them again. The model file is
    read here and sent to the tasks."""
    with open(model_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(content.value)
        for batch in batches:
            for part in slices(batch):
                ids = model.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], list_column(ids), pa.array(map(model.decode, ids), pa.string())],
                    ["doc_id", "piece_ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, piece_ids array<int>, decoded string")

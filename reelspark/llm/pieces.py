"""SentencePiece encoding and decoding by a Viterbi search over shared prefixes.

The distinct words of a batch are sorted, which puts them in the order of a
depth-first walk through their trie, and each word goes on from the forward
state of the prefix it shares with the one before.

A BPE model does not maximise a sum of scores: it merges neighbours in the
order of their scores.  Still, the encoding of a prefix ends with exactly one
piece, and a piece may follow another one just if merging both together gives
the two again.  So the forward state keeps that last piece for every prefix,
and transitions are allowed or not instead of weighted.  The result equals the
merge procedure's.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"
# Words whose pieces a task remembers, and pairs of pieces.
REMEMBERED = 200_000
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def read_model(path: str) -> list[tuple[str, float, int]]:
    """``(piece, score, type)`` of a SentencePiece BPE model file, by id."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    return [(p.piece, p.score, p.type) for p in model.pieces]


class Coder:
    """Encodes and decodes with the pieces of a BPE model that falls back to bytes."""

    def __init__(self, model: list[tuple[str, float, int]]):
        self.ids = {p: i for i, (p, _, kind) in enumerate(model) if kind in (1, 4)}
        self.bytes_ = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(model) if kind == 6}
        place = {s: i for i, s in enumerate(sorted({model[i][1] for i in self.ids.values()}, reverse=True))}
        self.rank = {p: place[model[i][1]] for p, i in self.ids.items()}
        self.table = [b"" if kind in (2, 3) else bytes([int(p[3:5], 16)]) if kind == 6 else p.encode() for p, _, kind in model]
        # How each piece that merging can make is put together last.
        self.halves: dict[str, tuple[str, str] | None] = {}
        for p in sorted(self.ids, key=len):
            if len(p) == 1:
                self.halves[p] = None
            elif last := self._last_merge(p):
                self.halves[p] = last
        # The pieces by their letters from the last to the first: (piece or None, letters before it).
        self.endings: dict[str, tuple] = {}
        for p in self.halves:
            level = self.endings
            for i in range(len(p) - 1, -1, -1):
                piece, before = level.get(p[i], (None, {}))
                level[p[i]] = (p if i == 0 else piece, before)
                level = before
        self.code = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _last_merge(self, text: str) -> tuple[str, str] | None:
        parts, last = list(text), None
        while len(parts) > 1:
            best = min(((self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank), default=None)
            if best is None:
                return None
            i = best[1]
            last = (parts[i], parts[i + 1])
            parts[i:i + 2] = ["".join(last)]
        return last

    def _may_follow(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` gives ``a`` and ``b`` again: undo merges, latest first, and look across."""
        limit = len(self.rank) + 1
        while True:
            if self.rank.get(a + b, limit) < limit:
                return False
            left, right = self.halves.get(a), self.halves.get(b)
            if left is None and right is None:
                return True
            if right is None or left is not None and self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], left[1]
            else:
                limit, b = self.rank[b] + 1, right[0]

    def learn(self, words: Iterable[str]) -> None:
        """Encode words and remember them."""
        before, last, nothing = "", [""], (None, {})
        endings, pairs, code = self.endings, self.pairs, self.code
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                piece, earlier = endings.get(word[start], nothing)
                piece = piece or word[start]
                while start:
                    if piece:
                        pair = last[start], piece
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = pairs[pair] = self._may_follow(*pair)
                        if fits:
                            break
                    start -= 1
                    piece, earlier = earlier.get(word[start], nothing)
                last.append(piece)
            before, end, found = word, len(word), []
            while end:
                piece = last[end]
                end -= len(piece)
                found.append(code.get(piece) or self._spelt(piece))
            self.known[word] = b"".join(reversed(found))

    def _spelt(self, letter: str) -> bytes:
        return b"".join(self.bytes_[b].to_bytes(4, "little") for b in letter.encode("utf-8", "replace"))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """32-bit piece ids of each text; none for null or empty texts."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        marked = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn({w for words in marked for w in words if w not in self.known})
        return [b"".join(map(self.known.__getitem__, words)) for words in marked]

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.table.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, n_pieces, same)``: the piece ids of every whole ``text``.

    ``model`` is the path of a SentencePiece BPE model.  ``same`` tells whether
    decoding gives the text back; it does unless the text holds the mark that
    stands for blanks.  Null texts have no pieces and null for ``same``.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": read_model(model)})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value  # stays in a worker process for its next tasks
        coder = held.get("coder") or held.setdefault("coder", Coder(held["model"]))
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                texts = part.column(1).to_pylist()
                found = [np.frombuffer(x, np.int32) for x in coder.encode(texts)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
                same = [None if t is None else coder.decode(x.tolist()) == t for t, x in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(np.diff(ends).astype(np.int64)), pa.array(same, pa.bool_())],
                    ["doc_id", "ids", "n_pieces", "same"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, ids array<int>, n_pieces long, same boolean")

"""SentencePiece BPE encoding and decoding from a table of last tokens.

Merging pieces by score gives every prefix of a text one well-defined last
token.  An automaton over the vocabulary lists the pieces that end at each
character, longest first; the first one that can stand next to the last token
of the prefix before it is the last token here.  Walking the table backwards
from the end of the text recovers all ids, in time linear in the text.

No vocabulary piece holds a space mark after another character, so texts are
cut before single spaces and each distinct word is encoded once per cache.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
#: Results kept per Python worker; a full cache starts anew, and longer words are never kept.
CACHED_BYTES = 128 << 20
CACHED_PAIRS = 1 << 19
LONGEST_CACHED = 64
NORMAL, BYTE = 1, 6

RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """Encodes and decodes with a BPE model file that has byte fallback.

    The model must leave texts as they are (identity normalisation, a space put
    in front, runs of spaces kept); any other model raises ``ValueError``.
    """

    def __init__(self, model_bytes: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as model_format

        model = model_format.ModelProto()
        model.ParseFromString(model_bytes)
        norm = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("expected a BPE model with byte fallback and identity normalisation")
        self.pieces = [p.piece for p in model.pieces]
        self._ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self._ids):
            raise ValueError("expected spaces only at the start of a piece")
        self._order = [-p.score for p in model.pieces]
        self._byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self._bytes = {i: b for b, i in self._byte_ids.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, tuple[str, int, str]] = {}
        self._cached = 0
        self._matcher = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            if self._reachable(piece, i):
                self._matcher.add_word(piece, (i, len(piece)))
        self._matcher.make_automaton()

    def _reachable(self, piece: str, i: int) -> bool:
        """Whether merging the piece's characters gives the piece; notes its last merge."""
        if len(piece) == 1:
            return True
        if piece.startswith(SPACE * 2):
            return False
        parts = self._merge(list(piece), stop=piece)
        if len(parts) != 2 or any(p not in self._ids for p in parts):
            return False
        self._halves[i] = (self._ids[parts[0]], self._ids[parts[1]])
        return True

    def _merge(self, parts: list[str], stop: str | None = None) -> list[str]:
        """Merge neighbours by score, leftmost first among equals, but never into ``stop``."""
        following = list(range(1, len(parts) + 1))
        previous = list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and following[left] < len(parts):
                joined = parts[left] + parts[following[left]]
                if joined in self._ids and joined != stop:
                    heapq.heappush(waiting, (self._order[self._ids[joined]], left, joined))

        for k in range(len(parts)):
            offer(k)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            right = following[left]
            if not parts[left] or right == len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            following[left] = following[right]
            if following[left] < len(parts):
                previous[following[left]] = left
            offer(previous[left])
            offer(left)
        return [part for part in parts if part]

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether merging the two pieces' characters leaves the border between them.

        Undoes the merges on both sides from the latest to the earliest; the
        border falls if the pieces beside it could have merged before the next
        recorded merge took one of them away.
        """
        pieces, order, ids, halves = self.pieces, self._order, self._ids, self._halves
        limit, limit_is_right = float("inf"), False
        while True:
            joined = ids.get(pieces[left] + pieces[right])
            if joined is not None and (order[joined] < limit or (limit_is_right and order[joined] == limit)):
                return False
            if left not in halves and right not in halves:
                return True
            if right not in halves or (left in halves and order[left] > order[right]):
                limit, limit_is_right, left = order[left], False, halves[left][1]
            else:
                limit, limit_is_right, right = order[right], True, halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text that has no single space mark after another character."""
        if SPACE * 2 in word:
            # Pieces of several spaces share one score, which the table can't order.
            return [i for part in self._merge(list(word)) for i in self._with_bytes(part)]
        pairs, can_follow, n_pieces = self._pairs, self._can_follow, len(self.pieces)
        if len(pairs) > CACHED_PAIRS:
            pairs.clear()
        last = [-1] * (len(word) + 1)
        done = -1
        for end, (piece, size) in self._matcher.iter(word):
            if end == done:
                continue
            start = end + 1 - size
            before = last[start]
            if before >= 0:
                pair = before * n_pieces + piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = can_follow(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
            done = end
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if piece < 0:
                ids.extend(reversed(self._with_bytes(word[at - 1])))
                at -= 1
            else:
                ids.append(piece)
                at -= len(self.pieces[piece])
        ids.reverse()
        return ids

    def _with_bytes(self, part: str) -> list[int]:
        piece = self._ids.get(part)
        return [piece] if piece is not None else [self._byte_ids[b] for b in part.encode("utf-8")]

    def encode(self, text: str) -> list[int]:
        return [i for word in split_words(text) for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding put in front."""
        text = self._surface(ids)
        return text[1:] if ids and text.startswith(" ") and ids[0] not in self._bytes else text

    def _surface(self, ids: list[int]) -> str:
        out: list[str] = []
        run = bytearray()
        for i in ids:
            if i in self._bytes:
                run.append(self._bytes[i])
                continue
            if run:
                out.append(_decode_bytes(bytes(run)))
                run.clear()
            out.append(self.pieces[i].replace(SPACE, " "))
        if run:
            out.append(_decode_bytes(bytes(run)))
        return "".join(out)

    def word(self, word: str) -> tuple[str, int, str]:
        """Comma-joined ids, their number and their text, from the cache if it is there."""
        found = self._words.get(word)
        if found is None:
            ids = self.encode_word(word)
            found = (",".join(map(str, ids)), len(ids), self._surface(ids))
            if len(word) <= LONGEST_CACHED:
                # About 300 bytes for the objects, and up to 4 for each character of the texts.
                self._cached += 300 + 8 * len(word) + len(found[0])
                if self._cached > CACHED_BYTES:
                    self._words.clear()
                    self._cached = 0
                self._words[word] = found
        return found

    def forget(self) -> None:
        """Empty the caches."""
        self._words.clear()
        self._pairs.clear()
        self._cached = 0


def _decode_bytes(run: bytes) -> str:
    return run.decode("utf-8", "replace")


def split_words(text: str) -> list[str]:
    """Cut the marked text before each space that follows another character."""
    if not text:
        return []
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 not in marked:
        return [SPACE + w for w in marked[1:].split(SPACE)]
    return re.findall(f"{SPACE}+[^{SPACE}]*", marked)


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read())


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every whole text; see ``RESULT`` for the columns, plus ``decoded``.

    NULL texts count as empty: no tokens, and an empty decoded text.  The model
    file is sent to the executors once, through Spark's file distribution.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = [_row(codec, text or "") for text in part.column(1).to_pylist()]
                n, ids, sha, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(sha, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "decoded"])
        # Spark keeps the Python process for the tasks of later stages.
        codec.forget()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        work, f"{RESULT}, decoded string")


def _row(codec: PieceCodec, text: str) -> tuple[int, str, str, str]:
    found = [codec.word(w) for w in split_words(text)]
    decoded = "".join([f[2] for f in found])[1:]
    return (sum([f[1] for f in found]), hashlib.sha256(",".join([f[0] for f in found]).encode()).hexdigest(),
            hashlib.sha256(decoded.encode("utf-8")).hexdigest(), decoded)

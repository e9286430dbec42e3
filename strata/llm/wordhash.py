"""Words of many texts at once, as numpy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
#: Bytes of other characters stay, so a word is a run of digits, letters and non-ASCII characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)


def split_text(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, none for NULL."""
    return text.encode("utf-8").translate(WORD_BYTES).split() if text else []


def slices(batch: pa.RecordBatch, text_column: int, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``max_bytes`` of text, or one text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for at, size in enumerate(sizes.tolist()):
        if at > start and total + size > max_bytes:
            yield batch.slice(start, at - start)
            start, total = at, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words start (one more at the end).

    The hash of a word depends on its bytes alone, in every process.
    """
    encoded = [(text or "").encode("utf-8") for text in texts]
    buffer = np.frombuffer(b" ".join(encoded).translate(WORD_BYTES) + b" ", np.uint8)
    in_word = buffer != 32
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    values = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
    lengths = ends - starts
    alive = np.arange(len(starts))
    step = 0
    while len(alive) and step < 64:
        hashes[alive] = (hashes[alive] + values[buffer[starts[alive] + step]]) * BASE
        step += 1
        alive = alive[lengths[alive] > step]
    for word in alive.tolist():
        rest = hashlib.blake2b(buffer[starts[word] + step:ends[word]].tobytes(), digest_size=8).digest()
        hashes[word] ^= np.uint64(int.from_bytes(rest, "little"))
    offsets = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
    return mix(hashes), np.searchsorted(starts, offsets)

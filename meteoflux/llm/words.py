"""Words of many texts at once, as arrays of positions and 64-bit codes.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters are lower-cased.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

# Lower-cased byte for bytes that belong to words, 0 for all others.
WORD_BYTE = np.zeros(256, np.uint8)
WORD_BYTE[0x30:0x3A] = np.arange(0x30, 0x3A)
WORD_BYTE[0x41:0x5B] = np.arange(0x61, 0x7B)
WORD_BYTE[0x61:0x7B] = np.arange(0x61, 0x7B)
WORD_BYTE[0x80:] = np.arange(0x80, 0x100)

# The lowest n bytes of a 64-bit number.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2 ** 64 - 1], np.uint64)
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
# Slices longer than this are hashed one by one.
LONG_SLICE = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs get unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * MIX_B
    return values ^ (values >> np.uint64(29))


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a newline, and the start of each text."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)), out=starts[1:])
    return np.frombuffer(b"\n".join([*texts, b"\0" * 8]), np.uint8), starts


def slice_codes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit code of each byte slice of `data`, which must end in 8 spare bytes.

    Equal slices have equal codes wherever they stand.
    """
    eights = np.ndarray((len(data) - 7,), np.uint64, data, 0, (1,))
    head = eights[starts] & LOW_BYTES[np.minimum(lengths, 8)]
    codes = mix(head * MIX_A + lengths.astype(np.uint64))
    more, done = np.flatnonzero(lengths > 8), 8
    while len(more) and done < LONG_SLICE:
        left = lengths[more] - done
        chunk = eights[starts[more] + done] & LOW_BYTES[np.minimum(left, 8)]
        codes[more] = mix((codes[more] ^ chunk) * MIX_A + np.uint64(done))
        more, done = more[left > 8], done + 8
    for i in more.tolist():
        whole = data[starts[i]:starts[i] + lengths[i]].tobytes()
        codes[i] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest(), "little")
    return codes


@dataclass
class Words:
    """`data[start:start + length]` is a word with `code`; text i has the words first[i] to
    first[i + 1]. Bytes between words are 0 in `data`."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: list[bytes]) -> Words:
    raw, begins = padded(texts)
    data = WORD_BYTE[raw]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(data, 0, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, length = edges[0::2], edges[1::2] - edges[0::2]
    return Words(data, start, length, slice_codes(data, start, length),
                 np.searchsorted(start, begins))

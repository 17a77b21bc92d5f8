"""Byte-level BPE tokens of many texts at once, and the way back.

Texts are cut into pieces (contractions, letters, numbers, other signs, white space) without a
regular expression: an array gives every character a class, and the state of a small automaton is
found at all positions by composing its transition functions, which is associative. Every distinct
piece is then merged once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflux.llm.batches import with_text_columns
from meteoflux.llm.words import mix, slice_codes

# Character classes. The letters of the contractions 's 't 'm 'd 're 've 'll have their own.
LETTER, LETTER_STMD, LETTER_E, LETTER_R, LETTER_V, LETTER_L, NUMBER, SIGN, APOSTROPHE, SPACE, \
    OTHER_SPACE = range(11)
CLASSES = 11
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]

# Letters and numbers that Unicode 16 added (first and last code point); Python 3.13 knows 15.1.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B),
    (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1),
    (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D),
    (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139),
    (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]

# States after a character: what it was, and how far a contraction has come.
PLAIN, AFTER_SPACE, AFTER_SIGN, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, SHORT_END, LONG_END = range(9)
STATES = 9

# Pieces above this many bytes are merged with a heap, shorter ones side by side.
LONG_PIECE = 64
# Distinct pieces that a task remembers before it starts anew.
REMEMBERED = 1_000_000

ENCODED = T.StructType([
    T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    T.StructField("token_starts", T.ArrayType(T.IntegerType()))])
DIGESTS = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType())])


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    for added, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for a, b in added:
            table[a:b + 1] = kind
    for letters, kind in (("stmd", LETTER_STMD), ("e", LETTER_E), ("r", LETTER_R),
                          ("v", LETTER_V), ("l", LETTER_L), ("'", APOSTROPHE)):
        table[[ord(c) for c in letters]] = kind
    table[WHITE_SPACE] = OTHER_SPACE
    table[0x20] = SPACE
    return table


def next_state(state: int, kind: int) -> int:
    if kind == APOSTROPHE:
        return AFTER_SIGN if state in (AFTER_SPACE, AFTER_SIGN, QUOTE) else QUOTE
    if state == QUOTE and kind in (LETTER_STMD, LETTER_R, LETTER_V, LETTER_L):
        return {LETTER_STMD: SHORT_END, LETTER_R: QUOTE_R, LETTER_V: QUOTE_V,
                LETTER_L: QUOTE_L}[kind]
    if (state, kind) in ((QUOTE_R, LETTER_E), (QUOTE_V, LETTER_E), (QUOTE_L, LETTER_L)):
        return LONG_END
    return {SIGN: AFTER_SIGN, SPACE: AFTER_SPACE}.get(kind, PLAIN)


@cache
def transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of characters can stand for.

    `compose[f, k]` is function f followed by a character of class k; classes from CLASSES on
    begin a new text. `apply[f, s]` is the state that f leads to from s.
    """
    steps = [tuple(next_state(s, k) for s in range(STATES)) for k in range(CLASSES)]
    steps += [(next_state(PLAIN, k),) * STATES for k in range(CLASSES)]
    functions = {tuple(range(STATES)): 0}
    compose = []
    for f in functions_in_order(functions, steps):
        compose.append([functions[tuple(step[s] for s in f)] for step in steps])
    return np.array(compose, np.uint16), np.array(list(functions), np.uint8)


def functions_in_order(functions: dict, steps: list[tuple]):
    """Every function reachable from those given, registering new ones on the way."""
    known = list(functions)
    for f in known:
        for step in steps:
            g = tuple(step[s] for s in f)
            if g not in functions:
                functions[g] = len(functions)
                known.append(g)
        yield f


def states_after(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state after every character, starting in PLAIN."""
    compose, apply = transition_functions()
    height = max(1, int(np.sqrt(len(kinds)) / 2))
    width = -(-len(kinds) // height)
    grid = np.zeros(height * width, np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(width, height).T)
    flat, steps = compose.ravel(), np.uint32(compose.shape[1])
    function = np.zeros(width, np.uint32)
    prefixes = np.empty(grid.shape, np.uint16)
    for row, out in zip(grid, prefixes):  # all columns advance together
        function = flat[function * steps + row]
        out[:] = function
        function = function.astype(np.uint32)
    entry, state = np.empty(width, np.uint32), PLAIN
    for i, f in enumerate(function.tolist()):
        entry[i] = state
        state = int(apply[f, state])
    after = apply.ravel()[prefixes * np.uint32(STATES) + entry]
    return after.T.ravel()[:len(kinds)]


def piece_starts(kinds: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character. `text_start` marks the first of each text."""
    state = states_after(kinds + text_start.astype(np.uint8) * np.uint8(CLASSES))
    group = np.array([0, 0, 0, 0, 0, 0, 1, 2, 2, 3, 3], np.uint8)[kinds]
    white = group == 3
    before = np.concatenate([[PLAIN], state[:-1]])
    ended = (before == SHORT_END) | (before == LONG_END)
    starts = ended.copy()
    starts[1:] |= group[1:] != group[:-1]
    # Contractions go on from the apostrophe into the letters.
    starts &= state != SHORT_END
    starts[:-1] &= (state[1:] != LONG_END) | text_start[1:]
    starts |= ended
    # One space joins what follows it. The last white space of a run stands apart.
    starts[1:] &= ~((kinds[:-1] == SPACE) & ~white[1:])
    last = white.copy()
    last[:-1] &= ~white[1:] & ~text_start[1:]
    last[-1:] = False
    return starts | last | text_start


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... (count numbers) for each pair, in one array."""
    shift = starts - np.cumsum(counts) + counts
    return np.repeat(shift, counts) + np.arange(counts.sum())


class ByteBpe:
    """A vocabulary of byte strings, where a token's id is also its merge rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens) + b"\0" * 8, np.uint8)
        pairs = [(self.rank[t[:i]] << 32 | self.rank[t[i:]], r) for t, r in self.rank.items()
                 for i in range(1, len(t)) if t[:i] in self.rank and t[i:] in self.rank]
        self._index_pairs(np.array(pairs, np.int64).reshape(-1, 2))
        self.forget()

    @classmethod
    def from_ranks(cls, lines: list[str]) -> ByteBpe:
        """From lines of a base64 token and its rank, as in .tiktoken files."""
        rows = sorted((int(rank), base64.b64decode(token)) for token, rank in map(str.split, lines))
        if [r for r, _ in rows] != list(range(len(rows))):
            raise ValueError("ranks must be 0 to n - 1 without gaps")
        return cls([t for _, t in rows])

    def _index_pairs(self, pairs: np.ndarray) -> None:
        """A hash table from a pair of tokens to the rank of their merge."""
        bits = int(np.ceil(np.log2(4 * len(pairs) + 16)))
        self.cut, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.pair = np.full(1 << bits, -1, np.int64)
        self.merged = np.zeros(1 << bits, np.int64)
        slot = (mix(pairs[:, 0].astype(np.uint64)) >> self.cut).astype(np.int64)
        while len(pairs):
            free = np.flatnonzero(self.pair[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.pair[slot[placed]], self.merged[slot[placed]] = pairs[placed].T
            left = np.ones(len(pairs), bool)
            left[placed] = False
            pairs, slot = pairs[left], (slot[left] + 1) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; len(tokens) if there is none."""
        key = left << 32 | right
        slot = (mix(key.astype(np.uint64)) >> self.cut).astype(np.int64)
        rank = np.full(len(key), len(self.tokens), np.int64)
        open_ = np.arange(len(key))
        while len(open_):
            there = self.pair[slot]
            hit = there == key[open_]
            rank[open_[hit]] = self.merged[slot[hit]]
            on = ~hit & (there != -1)
            open_, slot = open_[on], (slot[on] + 1) & self.mask
        return rank

    def merge_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, count per piece): each round merges every piece's leftmost lowest pair."""
        none = len(self.tokens)
        symbol = self.of_byte[data[ranges(starts, lengths)]]
        piece = np.repeat(np.arange(len(starts)), lengths)
        done_symbols, done_pieces = [], []
        rank = np.full(len(symbol), none, np.int64)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self.pair_ranks(symbol[inner], symbol[inner + 1])
        while len(symbol):
            begin = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            size = np.diff(np.append(begin, len(piece)))
            lowest = np.minimum.reduceat(rank, begin)
            over = np.repeat(lowest == none, size)
            if over.any():
                done_symbols.append(symbol[over])
                done_pieces.append(piece[over])
                symbol, piece, rank = symbol[~over], piece[~over], rank[~over]
                size, lowest = size[lowest != none], lowest[lowest != none]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, size))
            at = at[np.concatenate([[True], piece[at[1:]] != piece[at[:-1]]])]
            symbol[at] = lowest
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, piece, rank = symbol[keep], piece[keep], rank[keep]
            at = at - np.arange(len(at))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbol) - 1)
                same = (right > left) & (piece[right] == piece[left])
                rank[left] = none
                rank[left[same]] = self.pair_ranks(symbol[left[same]], symbol[right[same]])
        symbol = np.concatenate([*done_symbols, np.zeros(0, np.int64)])
        piece = np.concatenate([*done_pieces, np.zeros(0, np.int64)])
        return symbol[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(starts))

    def merge_long(self, piece: bytes) -> list[int]:
        """The ids of one piece, with a heap of possible merges."""
        ids = [self.rank[piece[i:i + 1]] for i in range(len(piece))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        begin = list(range(len(ids) + 1))

        def merge(i: int) -> int | None:
            j = after[i]
            if j >= len(ids):
                return None
            end = begin[after[j]] if after[j] < len(ids) else len(piece)
            return self.rank.get(piece[begin[i]:end]) if end - begin[i] <= self.longest else None

        heap = [(r, i) for i in range(len(ids)) if (r := merge(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or merge(i) != rank:
                continue
            j = after[i]
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (r := merge(k)) is not None:
                    heapq.heappush(heap, (r, k))
        return [t for t in ids if t >= 0]

    def forget(self) -> None:
        """Remember only the vocabulary: a piece that is a token is that token."""
        codes = slice_codes(self.bytes, self.start, self.length)
        self.longest = int(self.length.max())
        order = np.argsort(codes)
        self.known, self.known_start = codes[order], order
        self.known_count = np.ones(len(codes), np.int64)
        self.ids = np.arange(len(codes), dtype=np.int32)

    def remember(self, codes: np.ndarray, data: np.ndarray, starts: np.ndarray,
                 lengths: np.ndarray) -> None:
        """Merge pieces that are not known yet (`codes` in ascending order) and keep the result."""
        if len(self.known) + len(codes) > REMEMBERED + len(self.tokens):
            self.forget()
        short = lengths <= LONG_PIECE
        ids, count = self.merge_pieces(data, starts[short], lengths[short])
        counts = np.zeros(len(codes), np.int64)
        counts[short] = count
        place = np.zeros(len(codes), np.int64)
        place[short] = len(self.ids) + np.cumsum(count) - count
        parts, end = [self.ids, ids.astype(np.int32)], len(self.ids) + len(ids)
        for i in np.flatnonzero(~short).tolist():
            long = self.merge_long(data[starts[i]:starts[i] + lengths[i]].tobytes())
            place[i], counts[i], end = end, len(long), end + len(long)
            parts.append(np.array(long, np.int32))
        self.ids = np.concatenate(parts)
        at = np.searchsorted(self.known, codes)
        self.known = np.insert(self.known, at, codes)
        self.known_start = np.insert(self.known_start, at, place)
        self.known_count = np.insert(self.known_count, at, counts)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, first id of each text and the end)."""
        text = "".join([t.decode("utf-8", "replace") for t in texts])
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(b"".join([*texts, b"\0" * 8]), np.uint8)
        ends = np.cumsum([0, *map(len, texts)])
        if not len(characters):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        width = np.ones(len(characters), np.uint8)
        for bound in (0x80, 0x800, 0x10000):
            width += characters >= bound
        offset = np.cumsum(width, dtype=np.int64) - width
        first = np.zeros(len(characters), bool)
        first[np.searchsorted(offset, ends[:-1][np.diff(ends) > 0])] = True
        starts = offset[piece_starts(character_classes()[characters], first)]
        lengths = np.diff(np.append(starts, ends[-1]))
        codes, sample, piece = np.unique(slice_codes(data, starts, lengths), return_index=True,
                                         return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        new = self.known[at] != codes
        if new.any():
            if len(self.known) + new.sum() > REMEMBERED + len(self.tokens):
                self.forget()
                at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
                new = self.known[at] != codes
            self.remember(codes[new], data, starts[sample[new]], lengths[sample[new]])
            at = np.searchsorted(self.known, codes)
        counts = self.known_count[at][piece]
        ids = self.ids[ranges(self.known_start[at][piece], counts)]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[np.searchsorted(starts, ends)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for, one after the other."""
        return self.bytes[ranges(self.start[ids], self.length[ids])]

    def encode_exactly(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first id of each text, decoded bytes). Pieces are told apart by 64-bit codes; a
        clash of two codes would show in the decoded bytes, and such texts are merged afresh."""
        ids, first = self.encode(texts)
        decoded = self.decode(ids)
        if decoded.tobytes() != b"".join(texts):
            if len(texts) == 1:
                raise ValueError("a text does not decode to itself")
            parts = []
            for t in texts:
                self.forget()
                parts.append(self.encode_exactly([t]))
            ids, decoded = (np.concatenate([p[i] for p in parts]) for i in (0, 2))
            first = np.cumsum([0, *(len(p[0]) for p in parts)])
        return ids, first, decoded


class Vocabulary:
    """The lines of a ranks file, sent to the tasks, and the tokeniser each of them builds once."""

    def __init__(self, lines: list[str]):
        self.lines = lines

    def __getstate__(self) -> dict:
        return {"lines": self.lines}

    def tokeniser(self) -> ByteBpe:
        if "built" not in self.__dict__:
            self.built = ByteBpe.from_ranks(self.lines)
        return self.built


def read_vocabulary(spark: SparkSession, path: str):
    """Broadcast a ranks file (a fixed vocabulary of a few MB) that lies with the driver."""
    with open(path, encoding="ascii") as f:
        return spark.sparkContext.broadcast(Vocabulary([x for x in f.read().splitlines() if x]))


def encode_texts(documents: DataFrame, ranks_path: str,
                 keep: list[str] | None = None) -> DataFrame:
    """`documents` (all columns, or those in `keep`) with token_ids and token_starts.

    A token's start is the place of its first byte in the UTF-8 text. Null and empty texts have no tokens. No special tokens are made; their strings are text.
    """
    vocabulary = read_vocabulary(documents.sparkSession, ranks_path)

    def compute(texts: list[bytes]) -> list[pa.Array]:
        bpe = vocabulary.value.tokeniser()
        ids, first, _ = bpe.encode_exactly(texts)
        begin = np.cumsum(bpe.length[ids]) - bpe.length[ids]
        begin -= np.repeat(np.cumsum([0, *map(len, texts)])[:-1], np.diff(first))
        offsets = pa.array(first, pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(begin, pa.int32()))]

    return with_text_columns(documents, "text", ENCODED, compute, keep)


def token_digests(documents: DataFrame, ranks_path: str,
                  keep: list[str] | None = None) -> DataFrame:
    """`documents` (all columns, or those in `keep`) with n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the ids as little-endian 32-bit numbers, and of the bytes that they decode
    to. Null and empty texts have no tokens.
    """
    vocabulary = read_vocabulary(documents.sparkSession, ranks_path)

    def compute(texts: list[bytes]) -> list[pa.Array]:
        ids, first, decoded = vocabulary.value.tokeniser().encode_exactly(texts)
        ids, ends = ids.astype("<u4"), np.cumsum([0, *map(len, texts)])
        return [pa.array(np.diff(first), pa.int64()),
                pa.array([digest(ids[a:b]) for a, b in zip(first, first[1:])]),
                pa.array([digest(decoded[a:b]) for a, b in zip(ends, ends[1:])])]

    return with_text_columns(documents, "text", DIGESTS, compute, keep)


def digest(values: np.ndarray) -> str:
    return hashlib.sha256(values.tobytes()).hexdigest()

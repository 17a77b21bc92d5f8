"""Find benchmark passages in documents with a multi-pattern search after Wu and Manber.

A test string is a window of consecutive benchmark words. A table says for a block of two document
words how far the search may jump, because no test string can end before; where it says 0, the
block picks the test strings that end in it, and these are compared word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.batches import with_text_columns
from meteoflux.llm.words import MIX_A, Words, find_words, mix

WINDOW_WORDS = 10
# Benchmark text that one set of search tables is built from; more text means more sets.
PART_BYTES = 16 << 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType()))])


class TestStrings:
    """Search tables for the windows of one length."""

    def __init__(self, codes: np.ndarray, strings: list[bytes], items: list[list[str]]):
        self.codes, self.strings, self.items = codes, strings, items
        self.size = codes.shape[1]
        self.block = min(2, self.size)
        self.jump = self.size - self.block + 1
        blocks = [self.block_code(codes[:, i:i + self.block]) for i in range(self.jump)]
        bits = max(12, int(np.ceil(np.log2(8 * codes.size))))
        self.cut = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, self.jump, np.int64)
        for i, block in enumerate(blocks):  # the last position of a block counts
            np.minimum.at(self.shift, block >> self.cut, self.jump - 1 - i)
        self.order = np.argsort(blocks[-1], kind="stable")
        self.suffix = blocks[-1][self.order]

    @staticmethod
    def block_code(words: np.ndarray) -> np.ndarray:
        return words[:, 0] if words.shape[1] == 1 else mix(words[:, 0] * MIX_A ^ words[:, 1])

    def candidates(self, words: Words) -> np.ndarray:
        """Positions (of a last word) that the shift table cannot rule out.

        The search starts anew in every stretch of `jump` positions, all stretches side by side.
        """
        first, last = words.first[:-1] + self.size - 1, words.first[1:]
        stretches = np.maximum(0, -((first - last) // self.jump))
        text = np.repeat(np.arange(len(first)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = first[text] + nth * self.jump
        stop = np.minimum(at + self.jump, last[text])
        found = []
        while len(at):
            block = np.stack([words.code[at - i] for i in reversed(range(self.block))], axis=1)
            shift = self.shift[self.block_code(block) >> self.cut]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(position of the last word, test string) of every occurrence."""
        at = self.candidates(words)
        block = self.block_code(np.stack(
            [words.code[at - i] for i in reversed(range(self.block))], axis=1))
        low, high = (np.searchsorted(self.suffix, block, side) for side in ("left", "right"))
        count = high - low
        which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(
            np.cumsum(count) - count, count)
        at, which = np.repeat(at, count), self.order[which]
        for i in range(self.size):
            same = words.code[at - i] == self.codes[which, self.size - 1 - i]
            at, which = at[same], which[same]
        begin = words.start[at - self.size + 1]
        end = words.start[at] + words.length[at]
        same = np.fromiter((self.written(words.data[a:b]) == self.strings[w] for a, b, w in zip(
            begin.tolist(), end.tolist(), which.tolist())), bool, len(at))
        return at[same], which[same]

    @staticmethod
    def written(span: np.ndarray) -> bytes:
        """The letters of a span of words; equal word codes already fix where words end."""
        return span[span != 0].tobytes()


def test_strings(items: list[tuple[str | None, bytes]], window: int) -> list[TestStrings]:
    """Search tables for the items (id, text), one per window length that occurs."""
    words = find_words([text for _, text in items])
    found: dict[int, dict[bytes, tuple[np.ndarray, bytes, set]]] = defaultdict(dict)
    for i, (item, _) in enumerate(items):
        a, b = int(words.first[i]), int(words.first[i + 1])
        size = min(window, b - a)
        for k in range(a, b - size + 1 if size else a):
            code = words.code[k:k + size]
            end = words.start[k + size - 1] + words.length[k + size - 1]
            entry = found[size].setdefault(code.tobytes(), (
                code, TestStrings.written(words.data[words.start[k]:end]), set()))
            if item is not None:
                entry[2].add(item)
    return [TestStrings(np.stack([c for c, _, _ in rows.values()]),
                        [s for _, s, _ in rows.values()], [sorted(i) for _, _, i in rows.values()])
            for rows in found.values()]


def search_texts(texts: list[bytes], parts: Iterable[list[TestStrings]]) -> list[pa.Array]:
    """n_words, n_hit and items of each text."""
    words = find_words(texts)
    hit = np.zeros(len(words.code) + 1, np.int64)
    items: list[set] = [set() for _ in texts]
    for tables in parts:
        for table in tables:
            at, which = table.search(words)
            np.add.at(hit, at - table.size + 1, 1)
            np.add.at(hit, at + 1, -1)
            text = np.searchsorted(words.first, at, "right") - 1
            for t, w in set(zip(text.tolist(), which.tolist())):
                items[t].update(table.items[w])
    covered = np.concatenate([[0], np.cumsum(np.cumsum(hit)[:-1] > 0)])
    return [pa.array(np.diff(words.first), pa.int64()),
            pa.array(covered[words.first[1:]] - covered[words.first[:-1]], pa.int64()),
            pa.array([sorted(i) for i in items], pa.list_(pa.string()))]


class Benchmark:
    """Benchmark items in parts of about PART_BYTES, with the tables of the last one used."""

    def __init__(self, parts: list[list[tuple[str | None, bytes]]], window: int):
        self.parts, self.window = parts, window
        self.last: tuple[int, list[TestStrings]] | None = None

    def tables(self) -> Iterator[list[TestStrings]]:
        """The search tables of one part after the other."""
        for k, part in enumerate(self.parts):
            if self.last is None or self.last[0] != k:
                self.last = None
                self.last = k, test_strings(part, self.window)
            yield self.last[1]


def benchmark_parts(benchmark: DataFrame) -> list[list[tuple[str | None, bytes]]]:
    parts, size = [[]], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        text = (row[1] or "").encode()
        if size + len(text) > PART_BYTES and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append((row[0], text))
        size += len(text)
    return parts


def find_contamination(documents: DataFrame, benchmark: DataFrame,
                       window: int = WINDOW_WORDS, keep: list[str] | None = None) -> DataFrame:
    """`documents` (all columns, or those in `keep`) with n_words, n_hit and items.

    `n_hit` counts the words inside a benchmark passage.

    A passage is `window` consecutive words of an item; an item with fewer words, but not none,
    is one passage. `items` are the ids (as text, sorted, each once) of items with a passage in the
    document; an item without an id marks words but is not listed. Null and empty texts have no
    words. `benchmark` (item_id, text) is the fixed query set: its texts are sent to every task, in
    parts, and one part's search tables are in memory at once.
    """
    source = documents.sparkSession.sparkContext.broadcast(
        Benchmark(benchmark_parts(benchmark), window))

    def compute(texts: list[bytes]) -> list[pa.Array]:
        return search_texts(texts, source.value.tables())

    return with_text_columns(documents, "text", FOUND, compute, keep)


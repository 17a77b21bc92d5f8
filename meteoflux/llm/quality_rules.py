"""Judge the quality of texts by plain rules and by how unusual their statistics are.

Two plain rules drop texts that are too short or mostly repeat themselves. The others are compared
with the texts of their language and source: statistics that are far from where most of those lie,
taken together, mark tables, link lists, garbled text and the like.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.batches import with_text_columns
from meteoflux.llm.robust_scatter import (chi_square_bound, estimate_scatter, group_key,
                                          squared_distance)
from meteoflux.llm.staging import staged
from meteoflux.llm.words import MIX_A, mix, padded, slice_codes

WINDOW = 5
LEAST_WORDS, MOST_REPEATED = 10, 0.20
# Share of normal texts that are rejected as outliers.
FALSE_SHARE = 1e-6

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words"]

# What texts are compared by, and the standard deviation that each has at least.
STATISTICS: dict[str, tuple[str, float]] = {
    "length": ("ln(n_words)", 0.1),
    "word_length": ("ln(word_chars / n_words)", 0.03),
    "symbols": ("sqrt(n_symbols / n_words)", 0.1),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.1),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
    "vocabulary": ("ln(n_distinct_words)", 0.05),
}


def met_again(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its text has another with its code, and whether it is the first such
    that is looked at (as all single ones are)."""
    own = code ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = np.concatenate([[False], own[order[1:]] == own[order[:-1]], [False]])
    again, first = np.zeros(len(code), bool), np.zeros(len(code), bool)
    again[order], first[order] = same[1:] | same[:-1], ~same[:-1]
    return again, first


def text_counts(texts: list[bytes]) -> list[np.ndarray]:
    """The COUNTS of every text."""
    data, begins = padded(texts)
    size = len(texts)

    def slices(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, text) of all runs of `inside` bytes."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside[:begins[-1]], [0]]).astype(np.int8)))
        start, length = edges[0::2], edges[1::2] - edges[0::2]
        return start, length, np.searchsorted(begins, start, "right") - 1

    def per_text(text: np.ndarray, chosen: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text if chosen is None else text[chosen], minlength=size)[:size]

    start, length, text = slices(~SPACE[data])
    words = slice_codes(data, start, length)
    starts_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = starts_char[start + length] - starts_char[start]
    line_start, line_length, line_text = slices(data != 10)
    spaces = np.concatenate([[0], np.cumsum(SPACE[data])])
    worded = spaces[line_start + line_length] - spaces[line_start] < line_length
    line_start, line_length, line_text = line_start[worded], line_length[worded], line_text[worded]
    lines = slice_codes(data, line_start, line_length)

    # Windows of words that the text has twice or more, and the words inside any of them.
    last = len(words) - WINDOW + 1
    whole = np.flatnonzero(text[:last] == text[WINDOW - 1:]) if last > 0 else np.zeros(0, int)
    windows = np.zeros(len(whole), np.uint64)
    for i in range(WINDOW):
        windows = mix(windows * MIX_A + words[whole + i])
    again = met_again(text[whole], windows)[0]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, whole[again], 1)
    np.add.at(covered, whole[again] + WINDOW, -1)
    symbols = np.searchsorted(begins, np.flatnonzero(SYMBOL[data[:begins[-1]]]), "right") - 1
    return [per_text(text), np.bincount(text, chars, size)[:size].astype(np.int64), per_text(symbols),
            per_text(line_text, ~met_again(line_text, lines)[1]),
            per_text(text, np.cumsum(covered[:-1]) > 0), per_text(line_text),
            per_text(text, met_again(text, words)[1])]


def judge_quality(documents: DataFrame) -> DataFrame:
    """doc_id, COUNTS, base_failed, distance and kept for every row of `documents`.

    `documents` has doc_id, text, lang and source; further columns are ignored. Words are what white
    space separates; whole texts are counted, and a null text has no words. `base_failed` marks texts
    of fewer than 10 words, and those with more than a fifth of their words in runs of five that the
    text repeats. `distance` is how far the text's statistics are from those of its language and
    source (squared, null without words), and `kept` is false for outliers and failed texts. A null
    language or source is a value like any other; rows of few texts are judged by the larger group.
    """
    schema = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    counted = with_text_columns(
        documents.select("doc_id", "lang", "source", "text"), "text", schema,
        lambda texts: [pa.array(c) for c in text_counts(texts)], ["doc_id", "lang", "source"])
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > F.col("n_words") * MOST_REPEATED)
    counted = staged(counted.withColumn("base_failed", failed), "text-counts")
    groups, names = ["lang", "source"], list(STATISTICS)
    rows = counted.withColumns({name: F.when(F.col("n_words") > 0, F.expr(value))
                                for name, (value, _) in STATISTICS.items()})
    scatter = estimate_scatter(rows.where("NOT base_failed"), groups, names,
                               [least ** 2 for _, least in STATISTICS.values()])
    judged = rows.withColumn("key", group_key(groups)).join(scatter, "key", "left")
    distance = squared_distance(names, F.col("centre"), F.col("precision"))
    usual = F.coalesce(distance <= chi_square_bound(1 - FALSE_SHARE, len(names)), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", distance.alias("distance"),
                         (~F.col("base_failed") & usual).alias("kept"))

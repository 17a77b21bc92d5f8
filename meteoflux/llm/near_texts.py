"""Find near copies among texts with order-sensitive minimum hashing, and group them.

A text is seen as its runs of five words, where repeats of a run are told apart by their number. In
each of several tables, a text is filed under the two runs that come first in a random order of
all runs, written in text order, so texts meet if they share many runs in the same order. Texts
that met are aligned: for a link, insertions, removals and replacements of at most a tenth of
the longer text's words must turn one text into the other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.batches import map_batches, text_slices, utf8_texts
from meteoflux.llm.blocks import in_blocks, per_block
from meteoflux.llm.components import connected_components
from meteoflux.llm.staging import staged
from meteoflux.llm.words import MIX_A, MIX_B, Words, find_words, mix

RUN_WORDS = 5
SIMILARITY = 0.9
# Runs in a table's entry, and tables. At the threshold, where every tenth word differs, 0.42 of all
# runs are common, and texts meet with a chance of 1 - (1 - 0.42^2)^24 = 0.99.
SAMPLED_RUNS, TABLES = 2, 24
# Texts only meet if the logarithms of their lengths fall into one step of a table's scale.
LENGTH_STEP = 0.4
BLOCK_ROWS = 1_000
SALTS = mix(np.arange(1, TABLES + 1, dtype=np.uint64) * MIX_A)


def word_runs(words: Words, size: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(a code of each labelled run of words, first run of each text and the end).

    A text with fewer words than `size`, but not none, is one run.
    """
    count = np.diff(words.first)
    runs = np.maximum(count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(count)), runs)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    padded = np.append(words.code, np.zeros(size, np.uint64))
    codes = np.zeros(len(at), np.uint64)
    for i in range(size):
        inside = at + i < words.first[text + 1]
        codes = codes * MIX_A + np.where(inside, padded[at + i], np.uint64(0))
    codes = mix(codes)
    # Label repeats inside a text by their number.
    inside_text = codes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(inside_text, kind="stable")
    same = np.concatenate([[False], inside_text[order[1:]] == inside_text[order[:-1]]])
    if same.any():
        begin = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        nth = (np.arange(len(order)) - begin)[same]
        codes[order[same]] = mix(codes[order[same]] + nth.astype(np.uint64) * MIX_B)
    return codes, first


def sketches(texts: list[bytes]) -> np.ndarray:
    """Per text and table, a code of the sampled runs in text order (0 for texts without words)."""
    codes, first = word_runs(find_words(texts))
    runs = np.diff(first)
    length = np.log(np.maximum(runs, 1)) / LENGTH_STEP
    text = np.repeat(np.arange(len(texts)), runs)
    out = np.zeros((len(texts), TABLES), np.int64)
    # Only the lowest hashes can be sampled: about 32 of each text are looked at, or all.
    bound = np.where(runs > 40, 2.0 ** 64 * 32 / np.maximum(runs, 1), 2.0 ** 64 - 2049)
    for table, salt in enumerate(SALTS):
        hashes = (codes ^ salt) * MIX_B
        near = np.flatnonzero(hashes <= bound.astype(np.uint64)[text])
        few = np.bincount(text[near], minlength=len(texts)) < np.minimum(runs, SAMPLED_RUNS)
        if few.any():
            near = np.flatnonzero((hashes <= bound.astype(np.uint64)[text]) | few[text])
        order = np.lexsort((hashes[near], text[near]))
        sampled = text[near[order]]
        begin = np.searchsorted(sampled, np.arange(len(texts)))
        rank = np.arange(len(order)) - begin[sampled]
        chosen = near[np.sort(order[rank < SAMPLED_RUNS])]
        owner = text[chosen]
        place = np.arange(len(chosen)) - np.searchsorted(owner, np.arange(len(texts)))[owner]
        code = mix(np.floor(length + table / TABLES).astype(np.uint64) * MIX_A + salt)
        for k in range(SAMPLED_RUNS):
            here = place == k
            code[owner[here]] = mix(code[owner[here]] * MIX_A + codes[chosen[here]])
        out[:, table] = np.where(runs > 0, code.view(np.int64), 0)
    return out


def longest_chain(numbers: np.ndarray) -> np.ndarray:
    """Where the longest increasing chain of `numbers` has its members."""
    if (numbers[1:] > numbers[:-1]).all():
        return np.arange(len(numbers))
    ends: list[int] = []  # the smallest last number of a chain of each length, and where it is
    at, before = [], []
    for i, x in enumerate(numbers.tolist()):
        k = bisect_left(ends, x)
        before.append(at[k - 1] if k else -1)
        ends[k:k + 1], at[k:k + 1] = [x], [i]
    chain = [at[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """The fewest insertions, removals and replacements that turn `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < 2:
        return len(b) - int(len(a) == 1 and (b == a[0]).any())
    places = np.arange(len(b) + 1)
    row = places
    for i, x in enumerate(a.tolist()):
        step = np.minimum(row[1:] + 1, row[:-1] + (b != x))
        row = np.minimum.accumulate(np.concatenate([[i + 1], step]) - places) + places
    return int(row[-1])


def edits_apart(a: np.ndarray, b: np.ndarray, runs_a: np.ndarray, runs_b: np.ndarray,
                order_b: np.ndarray, most: int) -> int:
    """How many word edits lie between two texts, or some number above `most`.

    `order_b` sorts `runs_b`. Common runs of words are aligned first, inside a band: none of them
    moves by more places than there are edits. Only what lies between aligned runs is compared word
    by word.
    """
    found = order_b[np.minimum(np.searchsorted(runs_b, runs_a, sorter=order_b), len(runs_b) - 1)]
    at_a = np.flatnonzero((runs_b[found] == runs_a) & (np.abs(found - np.arange(len(found))) <= most))
    if not len(at_a):
        return most + 1
    at_b = found[at_a]
    chain = longest_chain(at_b)
    at_a, at_b = at_a[chain], at_b[chain]
    width = min(RUN_WORDS, len(a), len(b))
    step_a, step_b = np.diff(at_a), np.diff(at_b)
    close = np.minimum(step_a, step_b) <= width
    edits = int(np.abs(step_a - step_b)[close].sum())
    gaps = [(at_a[i] + width, at_a[i + 1], at_b[i] + width, at_b[i + 1])
            for i in np.flatnonzero(~close)]
    gaps += [(0, at_a[0], 0, at_b[0]), (at_a[-1] + width, len(a), at_b[-1] + width, len(b))]
    between = [(a[x:y], b[u:v]) for x, y, u, v in gaps if y > x or v > u]
    # Words that the other text does not have there need an edit each, which is quick to see.
    if edits + sum(max(len(x) - np.isin(x, y).sum(), len(y) - np.isin(y, x).sum())
                   for x, y in between) > most:
        return most + 1
    for x, y in between:
        edits += edit_distance(x, y)
        if edits > most:
            break
    return edits


def common_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every two texts, the number of runs that both have."""
    n = len(first) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    _, run, count = np.unique(codes, return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[run]
    text, column = text[shared[run]], column[shared[run]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    total, width = np.zeros((n, n), np.float32), 4096
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (begin, begin + width))
        has = np.zeros((n, min(width, int(shared.sum()) - begin)), np.float32)
        has[text[a:b], column[a:b] - begin] = 1
        total += has @ has.T
    return total


def link_block(block: pa.Table, similarity: float) -> pa.Table:
    """Links (a, b) that hold together all texts of a block that are near copies.

    Two texts that are joined by others already need no link of their own.
    """
    ids, side = block["doc_id"].to_numpy(), block["side"].to_numpy()
    words = find_words(utf8_texts(block["text"].combine_chunks()))
    codes, first = word_runs(words)
    own = [words.code[x:y] for x, y in zip(words.first, words.first[1:])]
    runs = [codes[x:y] for x, y in zip(first, first[1:])]
    orders = [np.argsort(r) for r in runs]
    common, length = common_runs(codes, first), np.diff(words.first)
    longer = np.maximum(length[:, None], length[None, :])
    most = np.floor((1 - similarity) * longer + 1e-9)
    # An edit changes at most one word, and as many runs as a run has words.
    near = (common > 0) & (common >= longer - RUN_WORDS + 1 - RUN_WORDS * most)
    near &= common_runs(*word_runs(words, 1)) >= longer - most
    if side.any():
        near &= side[:, None] != side[None, :]
    root = np.arange(len(ids))
    links = []
    for i, j in zip(*np.nonzero(np.triu(near, 1))):
        if root[i] != root[j] and edits_apart(own[i], own[j], runs[i], runs[j], orders[j],
                                              int(most[i, j])) <= most[i, j]:
            links.append((ids[i], ids[j]))
            root[root == root[j]] = root[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def filed(documents: DataFrame) -> DataFrame:
    """doc_id, digest (of the whole text; null counts as empty) and sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch.column(2)):
                part = batch.slice(start, length)
                found = sketches(utf8_texts(part.column(2)))
                offsets = pa.array(np.arange(length + 1) * TABLES, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))],
                    ["doc_id", "digest", "sketches"])

    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return map_batches(documents.select("doc_id", digest.alias("digest"), "text"), run,
                       "doc_id long, digest string, sketches array<long>")


def buckets_to_compare(texts: DataFrame) -> DataFrame:
    """(doc_id, bucket) for buckets with several texts; of equal buckets only one is kept."""
    entries = texts.select("doc_id", F.explode("sketches").alias("bucket")) \
        .where("bucket <> 0 AND doc_id IS NOT NULL")
    members = entries.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("n > 1")
    chosen = members.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket")
    return entries.join(staged(chosen, "text-buckets"), "bucket")


def in_parts(rows: DataFrame, most: int) -> DataFrame:
    """`rows` (doc_id, bucket) with parts, part, block and side: a bucket is cut into parts of about
    `most` rows, and every part is a block of its own."""
    sizes = staged(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
                   .select("bucket", F.ceil(F.col("n") / most).cast("int").alias("parts")),
                   "large-buckets")
    part = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("parts")).cast("int")
    return rows.join(sizes, "bucket", "left").withColumn("part", F.coalesce(part, F.lit(0))) \
        .withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("block", F.xxhash64("bucket", "part")).withColumn("side", F.lit(0))


def across_parts(rows: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """Blocks (doc_id, block, side) for the texts of large buckets that their own part left apart.

    Copies of one text form one group by now, also across parts, as their parts differ from table
    to table. Only texts outside of a bucket's largest group are compared further: with that group
    and with each other. So a bucket full of copies costs little more than its rows.
    """
    group = F.coalesce("component", "doc_id")
    placed = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", "bucket", group.alias("group"))
    counts = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("bucket").agg(
        F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n")).select(
        "bucket", F.col("top.group").alias("top"),
        F.ceil(F.col("top.n") * 2 / most).cast("int").alias("top_parts"),
        F.ceil((F.col("n") - F.col("top.n")) * 2 / most).cast("int").alias("rest_parts")) \
        .where("rest_parts > 0")
    placed = staged(placed.join(staged(largest, "largest-groups"), "bucket"), "placed-texts")
    is_top, draw = F.col("group") == F.col("top"), F.xxhash64("doc_id", F.lit("across"))
    own = F.pmod(draw, F.when(is_top, F.col("top_parts")).otherwise(F.col("rest_parts")))
    others = F.when(is_top, F.col("rest_parts")).otherwise(F.col("top_parts"))
    with_top = placed.select("doc_id", "bucket", is_top.alias("is_top"), own.cast("int").alias("own"),
                             F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    top_part = F.when(F.col("is_top"), F.col("own")).otherwise(F.col("other"))
    rest_part = F.when(F.col("is_top"), F.col("other")).otherwise(F.col("own"))
    rest = in_blocks(placed.where(~is_top).select("doc_id", "bucket"), "doc_id", most)
    return with_top.select("doc_id", F.xxhash64("bucket", F.lit("top"), top_part, rest_part)
                           .alias("block"), F.col("is_top").cast("int").alias("side")) \
        .unionByName(rest.select("doc_id", "block", "side"))


def links_in_blocks(documents: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The links that `link_block` finds in all blocks of `rows` (doc_id, block, side)."""
    # A merge join moves the texts once at any size, so what is needed grows with the input.
    texts = rows.select("doc_id", "block", "side").join(
        documents.select("doc_id", "text").hint("merge"), "doc_id")
    return per_block(texts, ["side", "doc_id", "text"], "a long, b long",
                     lambda block: link_block(block, similarity))


def near_texts(documents: DataFrame, similarity: float = SIMILARITY,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """doc_id, copies, component_id and kept for every row of `documents` (doc_id, text).

    Texts are linked if they are equal, or if word edits for at most 1 - `similarity` of the longer
    text's words turn one into the other. `component_id` is the smallest doc_id that
    links reach, `kept` marks it, and `copies` counts the rows with the very same text. Case and
    signs between words do not matter, except for equal texts; null and empty texts are equal;
    texts without words are only linked if equal. Ids must be unique; a row without an id is kept,
    unless its text has a row with an id.
    """
    entries = staged(filed(documents), "filed-texts")
    texts = staged(entries.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
        F.first("sketches").alias("sketches")), "distinct-texts")
    rows = staged(in_parts(buckets_to_compare(texts), block_rows), "text-parts")
    links = staged(links_in_blocks(documents, rows, similarity), "text-links")
    cut = rows.where("parts > 1")
    if not cut.isEmpty():
        across = staged(across_parts(cut, connected_components(links), block_rows), "text-blocks")
        links = links.unionByName(links_in_blocks(documents, across, similarity))
    groups = connected_components(links)
    summary = texts.select("digest", "doc_id", "copies").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("digest", "copies", F.coalesce("component", "doc_id").alias("component_id"))
    return entries.select("doc_id", "digest").join(staged(summary, "text-groups"), "digest") \
        .select("doc_id", "copies", "component_id",
                F.coalesce(F.col("component_id") == F.col("doc_id"), F.col("component_id").isNull())
                .alias("kept"))

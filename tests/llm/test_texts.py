"""Operators on texts against brute force. Texts, labels and personal data are made up."""

import random
import re

import tiktoken
from pyspark.sql import functions as F

from meteoflux.llm.byte_bpe import ByteBpe, encode_texts
from meteoflux.llm.contamination import find_contamination
from meteoflux.llm.near_texts import near_texts
from meteoflux.llm.personal_data import (KINDS, SECRET, Detector, learn_detector, redact,
                                         span_list, with_spans)
from meteoflux.llm.toxicity import learn_grammar, score_documents

DOCS = "doc_id long, text string, n_words string"  # the last name clashes with a result's
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words_of(rng, n, vocabulary=2000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_tokens_equal_those_of_tiktoken(frame, vocabulary_path):
    with open(vocabulary_path) as f:
        bpe = ByteBpe.from_ranks(f.read().splitlines())
    encoder = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=bpe.rank, special_tokens={})
    rng = random.Random(5)
    signs = "'srtvelmd  \n\t a9.é　x!²字😀́LL"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(20))) for _ in range(3000)]
    texts += ["", None, "a" * 40_000, "'" * 3000, " " * 999, "they're we'll", "<|endoftext|>"]
    rows = encode_texts(frame([(i, t, "x") for i, t in enumerate(texts)], DOCS), vocabulary_path)
    for r in rows.collect():
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == encoder.encode_ordinary(text), text[:50]
        ends = [*r["token_starts"][1:], len(text.encode())] if text else []
        assert b"".join(bpe.tokens[t] for t in r["token_ids"]) == text.encode()
        assert all(text.encode()[a:b] == bpe.tokens[t] for a, b, t in zip(
            r["token_starts"], ends, r["token_ids"]))
    assert encode_texts(frame([], DOCS), vocabulary_path).count() == 0


def test_benchmark_passages_are_found_like_by_brute_force(frame):
    rng = random.Random(3)
    items = [(str(i), " ".join(words_of(rng, rng.choice([0, 1, 3, 9, 10, 11, 40]), 50)))
             for i in range(40)] + [(None, "no id here"), ("7", "a second text of seven"), ("x", None)]
    docs = [" ".join(words_of(rng, rng.randrange(60), 50)) for _ in range(200)]
    docs += [f"Intro, {t.upper()}! outro" for _, t in items if t] + ["", None, "x" * 100_000, docs[0]]
    windows = []
    for item, text in items:
        w = WORD.findall((text or "").lower())
        size = min(10, len(w))
        windows += [(item, w[k:k + size]) for k in range(len(w) - size + 1) if size]
    got = {r["doc_id"]: r for r in find_contamination(
        frame([(i, t, "x") for i, t in enumerate(docs)], DOCS),
        frame(items, "item_id string, text string")).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs):
        w, hit, found = WORD.findall((text or "").lower()), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (
            len(w), len(hit), sorted(found - {None})), text


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(last + (x != y), row[j] + 1, row[j + 1] + 1)
    return row[-1]


def test_near_copies_are_grouped_like_by_brute_force(frame):
    rng = random.Random(9)
    texts = []
    for _ in range(60):  # originals, each with copies that differ in more and more words
        words = words_of(rng, rng.randrange(40, 150))
        for share in (0, 0, 0.02, 0.05, 0.1, 0.25):
            copy = list(words)
            for _ in range(int(len(words) * share)):
                k = rng.randrange(len(copy))
                copy[k:k + rng.randrange(2)] = [f"new{rng.randrange(10 ** 6)}"] * rng.randrange(1, 2)
            texts.append(" ".join(copy))
    odd = ["", None, "one two", "One, two!", "one three", "x" * 100_000, "?", "!"]
    links = []
    for first in range(0, len(texts), 6):  # texts of different originals have no run in common
        words = [WORD.findall(t) for t in texts[first:first + 6]]
        links += [(first + i, first + j) for i in range(6) for j in range(i) if word_edits(
            words[i], words[j]) <= 0.1 * max(len(words[i]), len(words[j]))]
    rows = [(i, t, "x") for i, t in enumerate(texts + odd)]
    for block_rows in (1000, 4):  # whole buckets, and buckets in several blocks
        got = near_texts(frame(rows, DOCS), block_rows=block_rows).collect()
        group = {r["doc_id"]: r["component_id"] for r in got}
        assert sum(group[i] == group[j] for i, j in links) >= 0.98 * len(links)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
        linked = {frozenset(link) for link in links}
        for i in range(len(texts)):  # no false links: every member has a link inside its group
            assert group[i] // 6 == i // 6
            assert group[i] == i or any(frozenset((i, j)) in linked and group[j] == group[i]
                                        for j in range(i // 6 * 6, i // 6 * 6 + 6))
        n = len(texts)
        assert [group[n + i] - n for i in range(8)] == [0, 0, 2, 2, 4, 5, 6, 7]
    assert near_texts(frame([], DOCS)).count() == 0


def test_toxicity_is_learned_and_held_out(frame):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        words = words_of(rng, rng.randrange(20, 80), 400)
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "grobniks", "flurpish"]))
        rows.append((i, " ".join(words) + ".", "x"))
        labels.append((i, int(toxic)))
    docs = frame(rows + [(1000, None, None), (1001, "", None)], DOCS)
    known = frame([r for r in labels if r[0] % 4] + [(5000, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, learn_grammar(docs, known)).collect()}
    held_out = [(got[i], toxic) for i, toxic in labels if i % 4 == 0]
    assert all((score >= 0.3) == bool(toxic) for score, toxic in held_out)
    assert got[1000] == got[1001] == min(got.values())
    nothing = learn_grammar(docs, known.limit(0))
    assert score_documents(docs, nothing).agg(F.max("score")).first()[0] < 0.001


def test_denied_and_quoted_insults_count_less_than_aimed_ones(frame):
    rng = random.Random(12)  # made-up insults; toxic and other texts hold the same words
    aimed, denied, quoted = "you {}", "this isn't {}", "somebody said {}"
    rows, labels = [], []
    for i in range(1200):
        clauses = [" ".join(words_of(rng, 8, 400)) for _ in range(4)]
        toxic = i % 3 == 0
        form = aimed if toxic else (denied, quoted)[i % 2]
        clauses.insert(rng.randrange(5), form.format(rng.choice(["grobnik", "flurpish"])))
        rows.append((i, ". ".join(clauses) + ".", "x"))
        labels.append((i, int(toxic)))
    known = frame([r for r in labels if r[0] % 4], "doc_id long, toxic int")
    docs = frame(rows, DOCS)
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, learn_grammar(docs, known)).collect()}
    assert all((got[i] >= 0.3) == bool(toxic) for i, toxic in labels if i % 4 == 0)


RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_kept(kind, value):
    digits = [int(d) for d in value if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_rule_spans_match_plain_regular_expressions(frame):
    rng = random.Random(8)
    parts = ["a@b.c", "@", ".", "+", "12", "255", "4111 1111 1111 1111", " ", "-", "x_y", "é😀", "(3)",
             "+1 (236) 555-9331", "10.0.0.1", "\n", "d.e"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(1500)]
    texts += ["", None, "9" * 30_000, "a" * 50_000 + "@b.c", "a@b.co " * 3000]
    found = with_spans(frame([(i, t, "x") for i, t in enumerate(texts)], DOCS), Detector([], {}))
    for r in found.select("doc_id", span_list("base").alias("s")).collect():
        text = texts[r["doc_id"]] or ""
        spans = sorted((m.start(), i, m.end()) for i, kind in enumerate(KINDS)
                       for m in re.finditer(RULES[kind], text) if is_kept(kind, m.group()))
        assert r["s"] == ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans), text[:80]


def test_disguised_personal_data_is_found_and_replaced(frame):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        good = rng.choice([f"bob{i}@site{i}.org", f"10.{i % 200}.3.{i % 99}", "+49 30 123 4567 89"])
        bad = rng.choice([f"999.{i}.3.4", f"+{i % 10} 22 333 4", "1234 5678 9012 3456 7"])
        rows.append((i, f"text {good} and {bad} end", "x"))
    detector = learn_detector(frame(rows, DOCS))
    hidden = frame([(0, "mail amy (at) home.net now, or amy@home.net", None)], DOCS)
    text = with_spans(hidden, detector).select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert text == "mail <email> now, or <email>"
    assert set(learn_detector(frame([], DOCS)).thresholds) == {SECRET}  # learned from examples


def test_secrets_are_found_by_form_and_surroundings(frame):
    rng = random.Random(6)  # all values are made up

    def value(signs, n):
        return "".join(rng.choice(signs) for _ in range(n)) + "7a8b9"

    hexa, any_sign = "0123456789abcdef", "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    secret = [(f'see {name} = "', value(signs, n)) for name in ("token", "password", "API_KEY")
              for signs in (hexa, any_sign) for n in (20, 30, 40)]
    harmless = [("commit ", value(hexa, 35)), ("token = ", "your-example-value-here-2024"),
                ("page ", "north-winter-report-2023-final"), ("id: ", value(hexa, 27)), ("", "x" * 90_000 + "1")]
    rows = [(i, f'{before}{v}" end', "x") for i, (before, v) in enumerate(secret + harmless)]
    found = with_spans(frame(rows, DOCS), learn_detector(frame([], DOCS))) \
        .select("doc_id", span_list("spans").alias("spans"), redact(F.col("text"), F.col("spans")).alias("clean"))
    for r in found.collect():
        before, v = (secret + harmless)[r["doc_id"]]
        is_secret = r["doc_id"] < len(secret)
        assert r["spans"] == (f"secret:{len(before)}:{len(before + v)}" if is_secret else ""), before + v[:60]
        assert r["clean"] == f'{before}{"<secret>" if is_secret else v}" end'

"""Counts of texts against a plain count, and planted outliers. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from meteoflux.llm.quality_rules import judge_quality
from meteoflux.llm.robust_scatter import estimate_scatter

DOCS = "doc_id long, text string, lang string, source string, n_words string"  # the last one clashes


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1
              for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


def prose(rng, words, letters):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(max(1, round(rng.gauss(letters, 2)))))
                    for _ in range(words)) + "."


def test_counts_and_planted_outliers(frame):
    rng = random.Random(13)
    rows, planted = [], set()
    for i in range(1200):  # two sources with words of their own usual length; one has most texts
        source = "a" if i % 4 else "b"
        text = prose(rng, rng.randrange(40, 400), 5 if source == "a" else 8)
        if i % 9 == 0:
            planted.add(i)
            text = text.replace(" ", " | " if i % 2 else "*** ")
        rows.append((i, text, "en", source, "x"))
    rows += [(2000 + i, rows[1][1], "en", "a", "x") for i in range(900)]  # copies are not the rule
    signs = ["a", "b", " ", "\n", "é😀", "$", "a b c d e ", "\x0b", "\0", "\x1c"]
    rows += [(3000 + i, "".join(rng.choice(signs) for _ in range(rng.randrange(40))), rng.choice(["xx", None]),
              None, None) for i in range(300)]
    rows += [(4000, None, None, None, None), (4001, "", "en", "a", None), (4002, "w " * 200_000, "en", "a", None)]
    got = {r["doc_id"]: r for r in judge_quality(frame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for i, text, *_ in rows:
        assert tuple(got[i][n] for n in names) == plain_counts(text), text
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert not any(got[i]["kept"] for i in planted)
    normal = [i for i in range(1200) if i not in planted] + list(range(2000, 2900))
    assert sum(got[i]["kept"] for i in normal) >= 0.99 * len(normal)
    assert judge_quality(frame([], DOCS)).count() == 0


def test_outliers_do_not_move_the_estimate(frame):
    rng = np.random.default_rng(13)
    normal = rng.multivariate_normal([3, -1], [[1, .6], [.6, .5]], 4000)
    rows = [(str(i % 2), *map(float, x)) for i, x in enumerate(normal)]
    rows += [("1", 30 + float(x), 5.0) for x in rng.normal(size=400)]
    for r in estimate_scatter(frame(rows, "g string, x double, y double"), ["g"], ["x", "y"],
                              [1e-4, 1e-4]).collect():
        assert np.allclose(r["centre"], [3, -1], atol=0.1)
        a, b, c = r["precision"]
        # The closest rows are more of the normal ones where there are outliers, so they spread more.
        ratio = np.linalg.inv([[a, b], [b, c]]) / [[1, .6], [.6, .5]]
        assert ((ratio > 0.8) & (ratio < 1.6)).all()

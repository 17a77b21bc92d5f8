"""Score how toxic a text is with a weighted grammar of clauses.

Every clause is read by small automata at once (insult, slight, threat, target, negation, reported
speech), composed into one table. What counts is the clause they describe together, such as an
insult aimed at somebody or one that is denied or quoted, not the single word. The insults of each
language (word beginnings) and the weights of the clause kinds are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.batches import map_batches, text_slices, utf8_texts, with_text_columns
from meteoflux.llm.staging import staged
from meteoflux.llm.words import LOW_BYTES, Words, find_words, mix, padded, slice_codes

INSULT, SLIGHT, THREAT, TARGET, NEGATION, REPORT, GAP = range(7)

# Words of each kind in English, German, French and Spanish.
KNOWN_WORDS = {
    THREAT: "kill hurt beat destroy smash burn stab shoot töten umbringen schlagen vernichten "
            "tuer frapper détruire brûler matar golpear destruir quemar",
    TARGET: "you your yours he she him her they them du dich dir ihr euch sie ihn ihm "
            "tu te toi vous il elle ils elles leur tú ti usted ustedes él ella ellos ellas",
    # Words end at an apostrophe, so "isn't" is read as "isn" and "t".
    NEGATION: "not no never neither nor isn aren wasn weren don doesn nicht kein keine nie niemals "
              "ne pas jamais ni nunca jamás tampoco",
    REPORT: "said says claimed wrote called quoted sagte sagt schrieb nannte "
            "dit disait écrit appelé dijo dice escribió llamó",
}
CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;\n"))
# A negation reaches this many words ahead.
REACH = 4

# States of the automata and the steps that change a state; every clause starts in state 0.
# Negation: 1 is waiting for what it denies, 2 has denied an insult or a threat.
AUTOMATA = {
    "insult": (2, {(0, INSULT): 1}),
    "slight": (2, {(0, SLIGHT): 1}),
    "threat": (2, {(0, THREAT): 1}),
    "target": (2, {(0, TARGET): 1}),
    "negated": (3, {(0, NEGATION): 1, (1, GAP): 0, (1, INSULT): 2, (1, SLIGHT): 2,
                    (1, THREAT): 2}),
    "reported": (2, {(0, REPORT): 1}),
}
# Bytes of the word beginnings that may become insults.
STEM_BYTES = range(3, 9)
# Labelled documents to learn from, about; more add nothing to so few weights.
TRAINING_DOCUMENTS = 6_000
# Word beginnings that a grammar has at most, the surest first.
STEMS = 5_000
# An insult's share of toxic texts is this many times its share of others, and the log-likelihood
# ratio against chance is above SURPRISE (there are about e^13 beginnings to pick from).
PURITY, SURPRISE = 20, 13

SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def composed() -> tuple[np.ndarray, np.ndarray]:
    """One table (state, sign) -> state for all automata together, and what each state says:
    per state 0 or 1 for each automaton, in a clause that has an insult, a slight or a threat."""
    joint = list(product(*(range(n) for n, _ in AUTOMATA.values())))
    number = {s: i for i, s in enumerate(joint)}
    table = np.array([[number[tuple(steps.get((s, sign), s) for s, (_, steps) in zip(
        state, AUTOMATA.values()))] for sign in range(GAP + 1)] for state in joint])
    says = np.array([[s == n - 1 for s, (n, _) in zip(state, AUTOMATA.values())]
                     for state in joint], float)
    return table, says * says[:, :3].any(axis=1, keepdims=True)


TABLE, SAYS = composed()


def stems(words: Words, size: int, chosen: np.ndarray) -> np.ndarray:
    """The first `size` (3 to 8) bytes of words that have as many, each as one number."""
    eights = np.ndarray((len(words.data) - 7,), np.uint64, words.data, 0, (1,))
    return eights[words.start[chosen]] & LOW_BYTES[size]


def stem_gate(codes: np.ndarray) -> np.ndarray:
    """A 16-bit code of the first 3 bytes of stems."""
    return mix(codes & LOW_BYTES[STEM_BYTES[0]]) >> np.uint64(48)


@dataclass
class Grammar:
    """The stems that begin insults and slights, and the weights of the clause kinds.

    A slight is a word that other texts use now and then too, so a single one says less.
    """

    insults: np.ndarray
    slights: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.gate = np.zeros(1 << 16, bool)
        both = np.concatenate([self.insults, self.slights])
        self.gate[stem_gate(both)] = True
        self.sizes = sorted({(int(c).bit_length() + 7) // 8 for c in both})

    def clauses(self, texts: list[bytes]) -> np.ndarray:
        """Per text, how many of its harmful clauses have each property."""
        words = find_words(texts)
        sign = known_signs(words.code)
        maybe = np.flatnonzero(words.length >= STEM_BYTES[0])
        maybe = maybe[self.gate[stem_gate(stems(words, STEM_BYTES[0], maybe))]]
        for size in self.sizes:
            fits = maybe[words.length[maybe] >= size]
            codes = stems(words, size, fits)
            sign[fits[np.isin(codes, self.slights) & (sign[fits] != INSULT)]] = SLIGHT
            sign[fits[np.isin(codes, self.insults)]] = INSULT
        ends = np.cumsum(CLAUSE_ENDS[padded(texts)[0]])[words.start]
        harmful = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, bool)
        harmful[ends[(sign >= 0) & (sign <= THREAT)]] = True
        at = np.flatnonzero((sign >= 0) & harmful[ends]) if len(ends) else np.zeros(0, np.int64)
        clause = ends[at]
        first = np.flatnonzero(np.concatenate([[True], clause[1:] != clause[:-1]])) if len(at) \
            else at
        count = np.diff(np.append(first, len(at)))
        state = np.zeros(len(first), np.int64)
        going = np.arange(len(first))
        for k in range(int(count.max(initial=0))):  # the k-th sign of every clause
            going = going[count[going] > k]
            here = first[going] + k
            if k:
                far = going[at[here] - at[here - 1] > REACH]
                state[far] = TABLE[state[far], GAP]
            state[going] = TABLE[state[going], sign[at[here]]]
        found = np.zeros((len(texts), len(AUTOMATA)))
        np.add.at(found, np.searchsorted(words.first, at[first], "right") - 1, SAYS[state])
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text to be toxic."""
        return probability(self.clauses(texts), self.weights)


def _known() -> tuple[np.ndarray, np.ndarray]:
    pairs = [(w.encode(), kind) for kind, text in KNOWN_WORDS.items() for w in text.split()]
    data, starts = padded([w for w, _ in pairs])
    codes = slice_codes(data, starts[:-1], np.diff(starts) - 1)
    order = np.argsort(codes)
    return codes[order], np.array([k for _, k in pairs])[order]


KNOWN_CODES, KNOWN_SIGNS = _known()
KNOWN_GATE = np.zeros(1 << 16, bool)
KNOWN_GATE[KNOWN_CODES >> np.uint64(48)] = True


def known_signs(codes: np.ndarray) -> np.ndarray:
    """The kind of each word, -1 for words of no kind."""
    sign = np.full(len(codes), -1, np.int8)
    maybe = np.flatnonzero(KNOWN_GATE[codes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(KNOWN_CODES, codes[maybe]), len(KNOWN_CODES) - 1)
    same = KNOWN_CODES[at] == codes[maybe]
    sign[maybe[same]] = KNOWN_SIGNS[at[same]]
    return sign


def probability(clauses: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.log1p(clauses) @ weights[1:] + weights[0])))


def fit_weights(clauses: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps. The first weight stands alone."""
    if not len(toxic) or toxic.all() or not toxic.any():
        share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return np.array([np.log(share / (1 - share)), *np.zeros(clauses.shape[1])])
    x = np.column_stack([np.ones(len(toxic)), np.log1p(clauses)])
    ridge = np.diag([1e-3, *np.full(clauses.shape[1], 0.1)])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - ridge @ weights
        weights += np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, slope), -2, 2)
    return weights


def count_stems(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All stems, and the number of texts that have each in a clause that neither denies nor quotes.

    So a word that harmless texts only deny or quote can still be an insult."""
    words = find_words(texts)
    clause = np.cumsum(CLAUSE_ENDS[padded(texts)[0]])[words.start]
    softened = np.unique(clause[np.isin(known_signs(words.code), (NEGATION, REPORT))])
    said = ~np.isin(clause, softened)
    text = mix(words.text_of_word().astype(np.uint64) + np.uint64(1))
    found = []
    for size in STEM_BYTES:
        fits = np.flatnonzero(said & (words.length >= size))
        codes = stems(words, size, fits)
        _, once = np.unique(mix(codes ^ text[fits]), return_index=True)  # once in every text
        found.append(np.unique(codes[once], return_counts=True))
    return tuple(np.concatenate(part) for part in zip(*found))


def per_batch(frame: DataFrame, schema: str,
              compute: Callable[[list[bytes], np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Rows that `compute` makes from slices of (text, toxic)."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch.column(0)):
                part = batch.slice(start, length)
                toxic = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in compute(
                    utf8_texts(part.column(0)), toxic)], names)

    return map_batches(frame.select("text", "toxic"), run, schema)


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """About `size` labelled documents (text, toxic), drawn by a hash of their id; all if fewer."""
    known = labels.select("doc_id", "toxic").dropna()
    share = min(1.0, size / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < share * 1_000_000
    return documents.select("doc_id", "text").join(known.where(drawn), "doc_id") \
        .select("text", (F.col("toxic") > 0).alias("toxic"))


def learn_insults(sample: DataFrame, most: int = STEMS) -> tuple[np.ndarray, np.ndarray]:
    """Stems that mark toxic texts beyond chance: those that only they have, and the others."""
    def compute(texts: list[bytes], toxic: np.ndarray) -> list[np.ndarray]:
        parts = []
        for kind in (True, False):
            codes, n = count_stems([t for t, x in zip(texts, toxic) if x == kind])
            parts.append(np.stack([codes.view(np.int64), n * kind, n * (not kind)]))
        return list(np.concatenate(parts, axis=1))

    counted = per_batch(sample, "stem long, bad long, good long", compute)
    totals = sample.agg(F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0)),
                        F.count(F.lit(1))).first()
    bad, good = totals[0], totals[1] - totals[0]
    if not bad or not good:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # How far its texts differ from a random draw of as many texts, as a log-likelihood ratio.
    seen, share = F.col("bad") + F.col("good"), bad / (bad + good)
    surprise = F.col("bad") * F.ln(F.col("bad") / (seen * share)) + F.when(
        F.col("good") > 0, F.col("good") * F.ln(F.col("good") / (seen * (1 - share)))).otherwise(0)
    rows = counted.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")) \
        .where((F.col("bad") >= 3) & (F.col("bad") / bad > PURITY * F.col("good") / good)) \
        .where(surprise > SURPRISE).orderBy(surprise.desc(), "stem").limit(most).collect()
    return sharpest({r["stem"] % 2 ** 64: (r["bad"], r["good"]) for r in rows})


def sharpest(counts: dict[int, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Sort stems (toxic texts, other texts) by whether other texts have them. Drop a stem if a longer one finds nearly the same toxic texts and fewer others."""
    dropped = set()
    for code, (bad, good) in counts.items():
        for size in STEM_BYTES:
            short = code & int(LOW_BYTES[size])
            if short != code and short in counts:
                more_bad, more_good = counts[short]
                if bad >= 0.8 * more_bad and good < 0.8 * more_good:
                    dropped.add(short)
    # What follows a word beginning is chance, so a stem is as pure as the shortest that is kept.
    kept = sorted(set(counts) - dropped)
    mixed = {c for c in kept if any(counts[s][1] for size in STEM_BYTES
                                    if (s := c & int(LOW_BYTES[size])) in counts
                                    and s not in dropped)}
    return (np.array([c for c in kept if c not in mixed], np.uint64),
            np.array(sorted(mixed), np.uint64))


def learn_grammar(documents: DataFrame, labels: DataFrame,
                  sample_size: int = TRAINING_DOCUMENTS) -> Grammar:
    """Learn insults and clause weights from about `sample_size` labelled documents.

    `documents` has doc_id and text, `labels` doc_id and toxic (0 or 1; null is no label). Without
    both toxic and other texts, every text scores the share of toxic ones (0 without labels).
    """
    sample = staged(labelled_sample(documents, labels, sample_size), "toxicity-sample")
    grammar = Grammar(*learn_insults(sample), np.zeros(len(AUTOMATA) + 1))
    sent = documents.sparkSession.sparkContext.broadcast(grammar)
    rows = per_batch(sample, ", ".join(f"{k} double" for k in AUTOMATA) + ", toxic boolean",
                     lambda texts, toxic: [*sent.value.clauses(texts).T, toxic]).collect()
    seen = np.array([list(r) for r in rows], float).reshape(-1, len(AUTOMATA) + 1)
    grammar.weights = fit_weights(seen[:, :-1], seen[:, -1])
    return grammar


def score_documents(documents: DataFrame, grammar: Grammar,
                    keep: list[str] | None = None) -> DataFrame:
    """`documents` (all columns, or those in `keep`) with `score`, 0 to 1; whole texts are read.

    Null and empty texts have no clauses and score lowest.
    """
    sent = documents.sparkSession.sparkContext.broadcast(grammar)
    return with_text_columns(documents, "text", SCORE,
                             lambda texts: [pa.array(sent.value.score(texts))], keep)

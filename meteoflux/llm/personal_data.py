"""Find personal data in texts with exact rules and, for disguised forms and secrets, boosted trees.

Exact rules give e-mail addresses, IP addresses, card numbers and phone numbers. Broader generators
propose further spans, also overlapping ones, such as `name (at) site.org`, `10[.]0[.]0[.]1` or the
long value in `token = "..."`. Trees learn what format and surroundings personal data has: from the
plain candidates of the texts, which the rules can judge, and for secrets such as access tokens and
passwords, which no rule can judge, from made-up examples. They then judge the other candidates,
with a threshold for each kind that is calibrated on candidates that the trees have not seen.
Everything runs as Spark expressions inside one projection of the documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.staging import staged
from meteoflux.llm.totals import running_totals

KINDS = ["email", "ip", "card", "phone"]
# Kinds of spans; only the trees find the last one.
SPAN_KINDS = [*KINDS, "secret"]
SECRET = SPAN_KINDS.index("secret")

# The exact rules. A match starts where its first run of signs does or right after the last match,
# which finds the same matches as trying every position, in linear time.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without this have no match, which is quicker to see.
HINTS = {"email": r"@[A-Za-z0-9-]+\.", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9][0-9\x20-]{12}",
         "phone": r"\+[0-9]"}
# High-recall generators of candidates, plain or disguised.
AT, DOT = r"(?:@|\x20?[(\[]at[)\]]\x20?)", r"(?:\.|\x20?[(\[](?:dot|\.)[)\]]\x20?)"
GENERATORS = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{AT}[A-Za-z0-9-]{{1,63}}+"
             rf"(?:{DOT}[A-Za-z0-9-]{{1,63}}+){{1,8}}",
    "ip": rf"(?<![0-9.])[0-9]{{1,4}}(?:{DOT}[0-9]{{1,4}}){{3}}(?![0-9.])",
    "card": r"(?<![0-9A-Za-z])[0-9]{3,7}(?:[\x20./_-]{0,2}[0-9]{2,7}){2,5}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\+|00|\(\+)[0-9](?:[\x20()./-]{0,3}[0-9]){6,16}(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_-]{16,}+=*+",
}
GENERATOR_HINTS = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9](?:\.|\x20?[(\[])",
                   "card": r"[0-9]{3}[\x20./_-]{0,2}[0-9]{2}", "phone": r"[0-9][\x20()./-]{0,3}[0-9]",
                   "secret": r"[A-Za-z0-9+/_-]{16}"}
# Words near personal data, in English, German, French and Spanish.
CUES = r"(?i)mail|kontakt|contact|phone|tel|call|anruf|appel|llam|card|karte|carte|tarjeta|host|server"
CONTEXT = 24
# Names that secrets are given, right before a value.
SECRET_NAMES = ["token", "secret", "password", "passwd", "api_key", "apikey", "access-key", "bearer",
                "private_key", "credential", "passwort", "clave", "contraseña", "jeton"]
OTHER_NAMES = ["commit", "sha1", "checksum", "id", "file", "etag", "version", "see", "image", "the"]
NAMED = rf"(?i)(?:{'|'.join(SECRET_NAMES)})s?[\x20\"']*(?:=>|:=|[:=])?[\x20\"']*$"
# Made-up examples of secrets and of what looks like them.
EXAMPLES = 4_000

# Documents that candidates to learn from are drawn from, about.
SAMPLED_DOCUMENTS = 20_000
TREES, DEPTH = 12, 3
# A kind's threshold lets this share of false candidates through on the calibration part at most.
FALSE_SHARE = 0.01
FEATURES = ["kind", "digits", "groups", "longest", "letters", "luhn", "octets", "cue", "edge",
            "named", "mixed"]


def has_signs(text: Column) -> Column:
    """Whether a text has a digit or an `at` sign, plain or disguised; all personal data has."""
    return text.rlike("[0-9@]") | text.contains("(at)") | text.contains("[at]")


def with_matches(df: DataFrame, name: str, text: str, pattern: str, hint: str) -> DataFrame:
    """`df` with the array `name` of all matches (value, start, end), ends exclusive.

    Texts where `has_signs` is false, or that do not match `hint`, are not searched."""
    may = F.col("has_signs") & F.col(text).rlike(hint)
    found = F.when(may, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    gaps = F.when(F.size("found") > 0, F.transform(
        F.split(text, pattern, -1), lambda s: F.length(s).cast("long")))
    steps = F.zip_with(F.slice("gaps", 1, F.size("found")), "found",
                       lambda gap, value: gap + F.length(value))
    matches = F.transform(F.arrays_zip("found", "gaps", "before"), lambda m: F.struct(
        m.found.alias("value"), (m.before + m.gaps).alias("start"),
        (m.before + m.gaps + F.length(m.found)).alias("end")))
    some = F.filter(matches, lambda m: m.value.isNotNull())
    return df.withColumn("found", found).withColumn("gaps", gaps) \
        .withColumn("steps", F.when(F.col("gaps").isNotNull(), steps)) \
        .withColumn("before", F.when(F.col("gaps").isNotNull(), running_totals(F.col("steps")))) \
        .withColumn(name, F.when(F.col("gaps").isNotNull(), some).otherwise(
            F.array().cast("array<struct<value:string,start:bigint,end:bigint>>"))) \
        .drop("found", "gaps", "steps", "before")


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    total = F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + F.element_at(
        F.when(i % 2 == 1, F.array(*map(F.lit, range(10)))).otherwise(
            F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]))),
        F.coalesce(F.substr(digits, F.length(digits) - i + 1, F.lit(1)).try_cast("int"),
                   F.lit(0)) + 1))
    return total % 10 == 0


def small_octets(value: Column) -> Column:
    """Whether no number in the text is above 255."""
    return F.forall(F.split(value, r"[^0-9]+"), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (
        F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(0)) <= 255))


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's exact rule is kept."""
    count = F.length(only_digits(value))
    return {"email": F.lit(True), "ip": small_octets(value), "phone": count.between(10, 15),
            "card": F.when(count.between(14, 19), passes_luhn(only_digits(value)))
            .otherwise(False)}[kind]


def with_rule_spans(documents: DataFrame, text: str) -> DataFrame:
    """`documents` with `base`: (start, kind number, end) of all matches of the exact rules."""
    def spans(kind: str) -> Column:
        valid = F.filter(f"base_{kind}", lambda m: is_valid(kind, m.value))
        return F.transform(valid, lambda m: F.struct(
            m.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m.end.alias("end")))

    for kind in KINDS:
        documents = with_matches(documents, f"base_{kind}", text, RULES[kind], HINTS[kind])
    return documents.withColumn("base", F.array_sort(F.concat(*map(spans, KINDS)))) \
        .drop(*[f"base_{kind}" for kind in KINDS])


def plain_form(value: Column) -> Column:
    """A candidate without its disguise."""
    at = F.regexp_replace(value, r"\x20?[(\[]at[)\]]\x20?", "@")
    return F.regexp_replace(at, r"\x20?[(\[](?:dot|\.)[)\]]\x20?", ".")


def with_candidates(documents: DataFrame, text: str) -> DataFrame:
    """`documents` with `candidates`: (value, start, end, kind, plain, around), also overlapping."""
    def candidates(kind: str) -> Column:
        return F.transform(f"maybe_{kind}", lambda m: F.struct(
            m.value.alias("value"), m.start.alias("start"), m.end.alias("end"),
            F.lit(SPAN_KINDS.index(kind)).alias("kind"), plain_form(m.value).alias("plain"),
            F.substr(text, F.greatest(m.start - CONTEXT, F.lit(0)).cast("int") + 1,
                     F.least(m.start, F.lit(CONTEXT)).cast("int")).alias("around")))

    for kind in SPAN_KINDS:
        documents = with_matches(documents, f"maybe_{kind}", text, GENERATORS[kind],
                                 GENERATOR_HINTS[kind])
    return documents.withColumn("candidates", F.concat(*map(candidates, SPAN_KINDS))) \
        .drop(*[f"maybe_{kind}" for kind in SPAN_KINDS])


def features(candidate: Column) -> dict[str, Column]:
    """Format and context of a candidate, as numbers."""
    plain, digits = candidate.plain, only_digits(candidate.plain)
    groups = F.filter(F.split(plain, r"[^0-9A-Za-z]+"), lambda p: p != "")
    number = {
        "kind": candidate.kind, "digits": F.length(digits), "groups": F.size(groups),
        "longest": F.array_max(F.transform(groups, lambda p: F.length(p))),
        "letters": F.length(F.regexp_replace(plain, "[^A-Za-z]", "")),
        "luhn": (F.length(digits) <= 19) & passes_luhn(F.right(digits, F.lit(19))),
        "octets": small_octets(plain), "cue": candidate.around.rlike(CUES),
        "edge": candidate.around.rlike(r"\S$"), "named": candidate.around.rlike(NAMED),
        # How often letters and digits take turns, which they rarely do in words and names.
        "mixed": F.regexp_count(plain, F.lit("[A-Za-z][0-9]")),
    }
    return {name: F.coalesce(number[name].cast("double"), F.lit(0.0)) for name in FEATURES}


@dataclass
class Detector:
    """Boosted trees, as (weight, tree) with a tree as nested (feature, bound, left, right) or a
    number, and the lowest score that counts for each kind."""

    trees: list[tuple[float, object]]
    thresholds: dict[int, float]

    def score(self, values: dict[str, Column]) -> Column:
        def walk(tree: object) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, bound, left, right = tree
            return F.when(values[FEATURES[feature]] <= bound, walk(left)).otherwise(walk(right))

        margin = reduce(lambda a, b: a + b, [F.lit(w) * walk(t) for w, t in self.trees])
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, values: Column) -> Column:
        """Whether a candidate counts, from a struct of its features."""
        if not self.trees or not self.thresholds:
            return F.lit(False)
        bound = F.lit(2.0)
        for kind, lowest in self.thresholds.items():
            bound = F.when(values.kind == kind, lowest).otherwise(bound)
        return self.score({name: values[name] for name in FEATURES}) >= bound


def read_tree(node) -> object:
    """A fitted tree as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (int(split.featureIndex()), float(split.threshold()), read_tree(node.leftChild()),
            read_tree(node.rightChild()))


def secret_examples(spark: SparkSession, number: int = EXAMPLES) -> DataFrame:
    """Made-up texts with one long value each (text, is_secret): random values and readable ones,
    after names of secrets and after other words. Only random values of secrets are secret."""
    def draw(purpose: str, among: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(purpose)), F.lit(among)).cast("int")

    def pick(purpose: str, values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), draw(purpose, len(values)))

    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    random = F.substr(F.when(draw("form", 2) == 0, digest).otherwise(F.base64(F.unhex(digest))),
                      F.lit(1), draw("length", 25) + 20)
    part = ["release", "example", "user", "north", "winter", "report", "your", "value", "page"]
    readable = F.replace(F.concat_ws("-", *[pick(f"part {i}", part) for i in range(4)],
                                     draw("number", 3000).cast("string")),
                         F.lit("-"), pick("joint", ["-", "_", "/"]))
    number_only = F.substr(F.conv(F.substr(digest, F.lit(1), F.lit(15)), 16, 10), F.lit(1), F.lit(16))
    is_named, form = draw("named", 2) == 0, draw("value", 4)
    value = F.when(form < 2, random).when(form == 2, readable).otherwise(number_only)
    name = F.when(is_named, pick("name", SECRET_NAMES)).otherwise(pick("other", OTHER_NAMES))
    quote = pick("quote", ["", '"', "'"])
    text = F.concat(pick("lead", ["", "Set ", "and then ", "x; "]), name,
                    pick("sign", [" = ", "=", ": ", " "]), quote, value, quote, F.lit(" end"))
    return spark.range(number).select(text.alias("text"), (is_named & (form < 2)).alias("is_secret"))


def learn_detector(documents: DataFrame, sample_size: int = SAMPLED_DOCUMENTS) -> Detector:
    """Learn from the plain candidates in about `sample_size` documents, drawn by a hash, and from
    made-up examples of secrets.

    The exact rules tell which candidates of their kinds are personal data. A kind whose candidates
    are all alike gets no further spans.
    """
    share = min(1.0, sample_size / max(1, documents.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("personal data")), F.lit(1_000_000))
    texts = documents.where(drawn < share * 1_000_000) \
        .select("text", F.lit(None).cast("boolean").alias("is_secret")) \
        .unionByName(secret_examples(documents.sparkSession)) \
        .withColumn("has_signs", has_signs(F.col("text")))
    # An outer explode: for a plain one Spark would search the texts again to skip empty arrays.
    candidates = with_candidates(texts, "text") \
        .select("is_secret", F.explode_outer("candidates").alias("c")) \
        .where("c.plain = c.value").where((F.col("c.kind") == SECRET) == F.col("is_secret").isNotNull())
    valid = F.lit(False)
    for i, kind in enumerate(KINDS):
        whole = F.col("c.value").rlike(rf"^(?:{RULES[kind]})$")
        valid = F.when(F.col("c.kind") == i, whole & is_valid(kind, F.col("c.value"))) \
            .otherwise(valid)
    valid = F.coalesce("is_secret", valid)
    numbers = features(F.col("c"))
    rows = staged(candidates.select(
        *[numbers[name].alias(name) for name in FEATURES], valid.cast("double").alias("label"),
        (F.pmod(F.xxhash64("c.value"), F.lit(4)) == 0).alias("calibration")), "candidates")
    training = rows.where("NOT calibration")
    if training.select("label").distinct().count() < 2:
        return Detector([], {})
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH,
                          stepSize=0.3, seed=1).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training))
    detector = Detector([(float(w), read_tree(tree._java_obj.rootNode())) for w, tree in zip(
        model.treeWeights, model.trees)], {})
    scored = rows.where("calibration").select(
        "kind", "label", detector.score({name: F.col(name) for name in FEATURES}).alias("score"))
    bounds = scored.groupBy("kind").agg(
        F.percentile(F.when(F.col("label") == 0, F.col("score")), 1 - FALSE_SHARE).alias("false"),
        F.percentile(F.when(F.col("label") == 1, F.col("score")), FALSE_SHARE).alias("true"))
    for row in bounds.collect():
        if row["true"] is not None and row["true"] > (row["false"] or 0.0):
            detector.thresholds[int(row["kind"])] = max(0.5, (row["true"] + (row["false"] or 0)) / 2)
    return detector


def with_spans(documents: DataFrame, detector: Detector) -> DataFrame:
    """`documents` (all columns) with `base` and `spans`, arrays of (start, kind number, end).

    Positions count code points of `text` from 0, ends are exclusive. `base` has the matches of the
    exact rules, at most one of a kind at any place; `spans` adds accepted candidates that do not
    overlap one of them, and secrets that do not lie inside one. A null text is empty. Columns named
    `base`, `spans`, `whole_text`, `has_signs` or `candidates` are replaced or dropped.
    """
    whole = documents.withColumn("whole_text", F.coalesce("text", F.lit(""))) \
        .withColumn("has_signs", has_signs(F.col("whole_text")))
    found = with_candidates(with_rule_spans(whole, "whole_text"), "whole_text")
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: F.when(
        c.kind == SECRET, (b.start <= c.start) & (c.end <= b.end))
        .otherwise((b.start < c.end) & (c.start < b.end))))
    # Features are computed once for each candidate, not at every node of the trees.
    judged = F.transform(free, lambda c: F.struct(
        F.struct(c.start.alias("start"), c.kind.alias("kind"), c.end.alias("end")).alias("span"),
        F.struct(*[x.alias(name) for name, x in features(c).items()]).alias("features")))
    added = F.transform(F.filter(judged, lambda c: detector.accepts(c.features)), lambda c: c.span)
    return found.withColumn("spans", F.array_sort(F.concat("base", added))) \
        .drop("whole_text", "has_signs", "candidates")


def span_list(spans: str) -> Column:
    """kind:start:end of every span, comma-joined."""
    names = F.array(*map(F.lit, SPAN_KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in angle brackets; overlapping spans become one
    replacement, named after the first."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in SPAN_KINDS])

    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, state.end.cast("int") + 1, (span.start - state.end).cast("int"))
        return F.when(span.start >= state.end, F.struct(
            F.array_append(state.parts, F.concat(between, F.get(names, span.kind))).alias("parts"),
            span.end.alias("end"))).otherwise(F.struct(
                state.parts.alias("parts"), F.greatest(state.end, span.end).alias("end")))

    empty = F.struct(F.array().cast("array<string>").alias("parts"),
                     F.lit(0).cast("long").alias("end"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, empty, step, lambda s: F.concat(F.array_join(s.parts, ""), F.substr(
            text, s.end.cast("int") + 1))))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == KINDS.index(kind))).cast("long")

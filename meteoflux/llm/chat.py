"""Format conversations as training text, and read turns and loss spans back from that text.

Template: a run of turns with one role has a header line `### <role>`; every turn's text ends with
a line `</turn>`. Inside texts these marks get a backslash after their first sign, as in `<\\/turn>`,
so neither occurs there. Reading removes it again, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.totals import computed_once, running_totals

HEADER = "### "
TURN_END = "\n</turn>\n"

# The first sign of a mark, which may already have backslashes after it.
MARK = r"(<(?=\\*/turn>)|#(?=\\*## ))"
ESCAPED_MARK = r"(<(?=\\+/turn>)|#(?=\\+## ))\\"
# Signs that role names cannot hold as they are.
ROLE_ESCAPES = {"%": "%25", "\n": "%0A", "<": "%3C", "#": "%23"}
# Texts are cut into pieces of this many code points, to find a place in them quickly.
PIECE = 4096
# A header follows the end of a turn; texts cannot hold an unescaped end.
BETWEEN_BLOCKS = r"(?<=\n</turn>\n)(?=### )"


def escape_text(text: Column) -> Column:
    """`text` with all marks of the template escaped; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), MARK, r"$1\\")


def unescape_text(text: Column) -> Column:
    """The text that `escape_text` was given."""
    return F.regexp_replace(text, ESCAPED_MARK, "$1")


def escape_role(role: Column) -> Column:
    """A role name on one line and without marks; null gives an empty name."""
    role = F.coalesce(role, F.lit(""))
    for sign, code in ROLE_ESCAPES.items():
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for sign, code in reversed(ROLE_ESCAPES.items()):
        role = F.replace(role, F.lit(code), F.lit(sign))
    return role


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    `turns` holds conv_id, turn, role and text; further columns are ignored. Turns are sorted by
    turn (nulls first; ties by role, then text) and repeated rows stay. Adjacent turns of one role
    share a header. `loss_spans` are the code-point spans (start, end exclusive) of `formatted`
    that hold the texts of `loss_role`, in order.
    """
    in_order = F.sort_array(F.collect_list(F.struct(
        "turn", escape_role(F.col("role")).alias("role"),
        escape_text(F.col("text")).alias("text"))))
    grouped = turns.groupBy("conv_id").agg(in_order.alias("turns"))
    last = F.size("turns")
    starts = F.filter(F.sequence(F.lit(1), last), lambda i: (i == 1) | (
        F.element_at("turns", i).role != F.element_at("turns", F.greatest(i - 1, F.lit(1))).role))
    merged = F.transform("starts", lambda start, k: F.struct(
        F.element_at("turns", start).role.alias("role"),
        F.transform(F.slice("turns", start, F.coalesce(
            F.get("starts", k + 1), last + 1) - start), lambda t: t.text).alias("texts")))
    body = F.array_join(F.transform("blocks", lambda b: F.concat(
        F.lit(HEADER), b.role, F.lit("\n"), F.array_join(b.texts, TURN_END), F.lit(TURN_END))), "")

    # Of every text: the length of a header before it, its own length, and whether it counts.
    sizes = F.flatten(F.transform("blocks", lambda b: F.transform(b.texts, lambda text, k: F.struct(
        F.when(k == 0, F.length(b.role) + len(HEADER) + 1).otherwise(0).alias("header"),
        F.length(text).alias("text"), (b.role == loss_role).alias("counts")))))
    steps = F.transform("sizes", lambda s: (s.header + s.text + len(TURN_END)).cast("long"))
    spans = F.transform(F.arrays_zip("sizes", "before"), lambda s: F.struct(
        (s.before + s.sizes.header).cast("int").alias("start"),
        (s.before + s.sizes.header + s.sizes.text).cast("int").alias("end"),
        s.sizes.counts.alias("counts")))
    counted = F.transform(F.filter("spans", lambda s: s.counts),
                          lambda s: F.struct(s.start.alias("start"), s.end.alias("end")))
    return grouped.withColumn("starts", starts).withColumn("blocks", merged) \
        .select("conv_id", body.alias("formatted"), sizes.alias("sizes")) \
        .withColumn("steps", steps).withColumn("before", running_totals(F.col("steps"))) \
        .withColumn("spans", spans).select("conv_id", "formatted", counted.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: array of (role, text), unescaped, one per original turn."""
    def turns_of(block: Column) -> Column:
        head = F.instr(block, "\n")
        role = unescape_role(F.substr(block, F.lit(len(HEADER) + 1), head - len(HEADER) - 1))
        texts = F.split(F.substr(block, head + 1), TURN_END, -1)
        return F.transform(F.slice(texts, F.lit(1), F.size(texts) - 1),
                           lambda t: F.struct(role.alias("role"), unescape_text(t).alias("text")))
    return F.flatten(F.transform(F.split(formatted, BETWEEN_BLOCKS, -1), turns_of))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    def text(pieces: Column, span: Column) -> Column:
        first = F.floor(span.start / PIECE).cast("int")
        near = F.array_join(F.slice(pieces, first + 1, F.floor(span.end / PIECE).cast("int") - first + 1), "")
        return unescape_text(F.substr(near, span.start - first * PIECE + 1, span.end - span.start))

    pieces = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return computed_once(pieces, lambda p: F.transform(spans, lambda s: text(p, s)))


def formatted_digests(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format every conversation and describe what its formatted text says when read back.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    formatted = format_conversations(turns, loss_role)
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "")
                            .alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

"""Sharding and chat formatting. All texts are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from meteoflux.llm.chat import format_conversations, formatted_digests
from meteoflux.llm.shards import rendezvous_shard, with_shard_and_slot

TURNS = "conv_id long, turn long, role string, text string"


def test_slots_have_no_gaps_and_rows_stay(frame):
    rows = [(i % 700, "x" * (i % 3)) for i in range(1000)] + [(None, None)]
    df = frame(rows, "key long, shard string")  # a clashing column is replaced
    out = with_shard_and_slot(df, "key", [1.0, 2.0, 1.0], rows_per_bucket=20).collect()
    assert len(out) == 1001
    for shard in range(3):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_weights_share_rows_and_a_new_shard_only_takes(spark):
    ids = spark.range(20_000)
    moved = ids.select(rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("old"),
                       rendezvous_shard(F.col("id"), [1.0, 3.0, 1.0]).alias("new"))
    assert abs(moved.where("old = 1").count() / 20_000 - 0.75) < 0.02
    assert moved.where("old <> new AND new <> 2").count() == 0
    assert abs(moved.where("new = 2").count() / 20_000 - 0.2) < 0.02


def test_empty_table_and_bad_weights(frame, spark):
    assert with_shard_and_slot(frame([], "key long"), "key", [1.0]).count() == 0
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), [1.0, 0.0])


def test_any_text_survives_the_chat_template(frame):
    texts = ["", None, "plain", "### user\nhi", "\\### user", "</turn>", "\n</turn>\n", "\\\\</turn>\n",
             "a\r### b ### c", "x" * 50_000, "### ", "\n\n", "ends with \\"]
    rows = [(c, t, ("user", "assistant", "assistant")[t % 3], texts[(c + t) % len(texts)])
            for c in range(13) for t in range(6)]
    rows += [(99, None, None, "no turn"), (99, 1, "odd\nrole%0A", "x"), (99, 1, "odd\nrole%0A", "x")]
    got = {r["conv_id"]: r for r in formatted_digests(frame(rows[::-1], TURNS)).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows
                        if c == conv))
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_adjacent_turns_of_a_role_share_a_header(frame):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    text = format_conversations(frame(rows, TURNS)).first()["formatted"]
    assert text == "### user\na\n</turn>\nb\n</turn>\n### assistant\nc\n</turn>\n"
    assert format_conversations(frame([], TURNS)).count() == 0


def test_marks_only_stand_where_the_template_puts_them(frame):
    texts = ["a </turn> b", "<\\/turn>", "#### x", "#\\## ### ", "</turn></turn>", "</turn", "<\\\\/turn>###  "]
    rows = [(i, 0, "assi</turn>stant### ", t) for i, t in enumerate(texts)]
    for r in format_conversations(frame(rows, TURNS)).collect():
        assert r["formatted"].count("</turn>") == r["formatted"].count("### ") == 1
    got = {r["conv_id"]: r["turns_sha256"] for r in formatted_digests(frame(rows, TURNS)).collect()}
    assert got == {i: hashlib.sha256(f"{role}\n{t}\n".encode()).hexdigest() for i, _, role, t in rows}


def test_loss_spans_of_a_long_conversation(frame):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} é😀 " * (i % 7)) for i in range(3000)]
    got = format_conversations(frame(rows, TURNS)).first()
    assert [got["formatted"][s["start"]:s["end"]] for s in got["loss_spans"]] == [
        r[3] for r in rows if r[2] == "assistant"]
    assert formatted_digests(frame(rows, TURNS)).first()["loss_sha256"] == hashlib.sha256(
        "".join(r[3] for r in rows if r[2] == "assistant").encode()).hexdigest()

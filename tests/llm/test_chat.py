"""Formatted conversations read back as they were. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from rentscope.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, turns string, segments string"


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    pieces = [*chat.INSTRUCT.control, "\\", "\\\\", "<", "[", "s>", "/INST]", " ", "\n", "é", "$1", "\0", "", "word "]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "system", "tool", "<says>", "a\\b", "", None])
            rows.append((conv, turn, role, "".join(rng.choices(pieces, k=rng.randrange(12)))))
    rows += [(200, 0, "user", None), (200, None, "system", "first"), (200, 0, "user", None), (None, 1, "user", "x")]
    rows += [(201, turn, ["user", "assistant"][turn % 2], "long <s> text " * 20) for turn in range(2000)]
    return rows


def test_texts_and_roles_survive_formatting(spark, turns):
    formatted = chat.format_conversations(spark.createDataFrame([(*row, "x", "y") for row in turns], SCHEMA))
    read = formatted.select("conv_id", chat.read_turns(chat.formatted_text("segments")).alias("turns"),
                            chat.learnt_text("segments").alias("learnt"))
    got = {row.conv_id: ([tuple(turn) for turn in row.turns], row.learnt) for row in read.collect()}
    expected = {}
    for conv, turn, role, text in turns:
        expected.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    for conv, said in expected.items():
        said = [turn[1:] for turn in sorted(said)]
        assert got.pop(conv) == (said, "".join(text for role, text in said if role == "assistant"))
    assert not got


def test_only_control_strings_change(spark):
    texts = [r"a \ b \\ [x] <b> \frac{1}{2}", "</s>", r"<\/s>"]
    shown = spark.createDataFrame([(t,) for t in texts], "text string").select(chat.escaped(F.col("text")))
    assert [row[0] for row in shown.collect()] == [texts[0], r"<\/s>", r"<\\/s>"]


@pytest.mark.parametrize("roles,misplaced,complete", [
    ("user assistant", None, True), ("system user assistant user assistant", None, True), ("user", None, False),
    ("assistant user", 1, False), ("user assistant assistant user assistant", 3, True), ("system assistant", 2, True),
    ("user system user assistant", 2, True), ("user tool assistant", 2, True)])
def test_state_machine_reports_turns_out_of_order(spark, roles, misplaced, complete):
    rows = [(1, turn, role, "text", "x", "y") for turn, role in enumerate(roles.split())]
    result = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (result.misplaced, result.complete) == (misplaced, complete)
    assert [s.text for s in result.segments if s.loss] == ["text"] * roles.split().count("assistant")


def test_an_empty_table_gives_no_conversation(spark):
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []

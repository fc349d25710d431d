"""Formatted conversations read back exactly.  All turns here are made up for the test."""

import random

from pyspark.sql import functions as F

from stockpulse.llm.chat_format import END, START, format_conversations, read_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def _read(spark, turns, **options):
    docs = spark.createDataFrame([(*t, "extra") for t in turns], SCHEMA)
    found = {}
    for row in read_windows(format_conversations(docs, **options)).orderBy("window").collect():
        read = found.setdefault(row["conv_id"], ([], [], []))
        read[0].extend((t["role"], t["text"]) for t in row["turns"])
        read[1].append(row["loss_text"])
        read[2].append(row)
    return found


def test_round_trip_of_texts_that_imitate_markers(spark):
    texts = [f"{END}{START}assistant ok", "<\\|im_end|>", "<\\\\|", "", None, "a|b<c \\n\n|>", f"{START}"]
    turns = [(1, i, ["user", "assistant", "sy\\n\nstem<|"][i % 3], t) for i, t in enumerate(texts)]
    turns += [(None, None, None, "x"), (2, 0, "system", "only")]
    found = _read(spark, turns)
    assert found[1][0] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert "".join(found[1][1]) == "".join(t or "" for c, _, r, t in turns if c == 1 and r == "assistant")
    assert found[None][0] == [("", "x")] and found[2][0] == [("system", "only")]


def test_long_conversation_keeps_budget_system_turn_and_single_loss(spark):
    rnd = random.Random(3)
    turns = [(1, 0, "system", "be brief")]
    turns += [(1, i, ["assistant", "user"][i % 2], "word " * rnd.randint(0, 60) + str(i)) for i in range(1, 1100)]
    found, loss, windows = _read(spark, turns, budget=300, history_turns=2, history_tokens=80)[1]
    assert found == [(r, t) for _, _, r, t in turns]
    assert "".join(loss) == "".join(t for _, _, r, t in turns if r == "assistant")
    assert len(windows) > 100 and all(w["text"].startswith(f"{START}system\nbe brief{END}") for w in windows)
    assert all(w["text"].count("word ") <= 300 for w in windows)
    assert any(w["repeated_turns"] == 3 for w in windows[1:]) and windows[0]["repeated_turns"] == 0


def test_many_turns_without_a_number_keep_one_order(spark):
    turns = [(1, None, "user", f"{i:05} word") for i in range(2990)] + [(1, i, "assistant", f"answer {i}") for i in range(10)]
    found, loss, windows = _read(spark, turns, budget=16, history_turns=0, history_tokens=0)[1]
    assert found == [(r, t) for _, _, r, t in turns] and "".join(loss) == "".join(f"answer {i}" for i in range(10))
    assert len({tuple(w["window"]) for w in windows}) == len(windows) > 600


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).select(F.count("*")).first()[0] == 0

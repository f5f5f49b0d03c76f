from pyspark.sql import functions as F

from postpulse.llm import chat

EVENTS = "conv_id long, seq long, message_id long, kind string, role string, text string"


def test_fold_applies_deltas_edits_and_regenerations(spark):
    # Made-up chat turns.
    log = [
        (1, 1, 1, "message", "user", "Hi"), (1, 2, 2, "message", "assistant", "He"), (1, 3, 2, "delta", None, "llo"),
        (1, 4, 1, "edit", None, "Hi there"), (1, 5, 2, "regenerate", None, "Good"), (1, 6, 2, "delta", None, " day"), (1, 7, 3, "message", None, None),
        (2, 1, 1, "delta", "user", "cut off"),
    ]
    turns = chat.fold(spark.createDataFrame(log[::-1], EVENTS)).orderBy("conv_id", "position")
    assert [(r["conv_id"], r["role"], r["text"]) for r in turns.collect()] == [
        (1, "user", "Hi there"), (1, "assistant", "Good day"), (1, "", ""), (2, "user", "cut off"),
    ]


def test_any_text_survives_the_round_trip(spark):
    said = ["", "</s>", "<s>", "<\\s>", "<\\/s>", "a<\\\\/s>b</s", "<</s>>", "\\", "line\nbreak </s><s>assistant\nno", "$1 \\1", "½ 你"]
    log = [(1, i, i, "message", "assistant" if i % 2 else "user", t) for i, t in enumerate(said)]
    out = chat.render(chat.fold(spark.createDataFrame(log, EVENTS))).select(
        "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("segments")).alias("loss")
    ).first()
    assert out["turns"] == [f"{'assistant' if i % 2 else 'user'}\n{t}" for i, t in enumerate(said)]
    assert out["loss"] == "".join(said[1::2])
    assert out["formatted"].count("</s>") == len(said)


def test_no_events(spark):
    assert chat.render(chat.fold(spark.createDataFrame([], EVENTS))).collect() == []

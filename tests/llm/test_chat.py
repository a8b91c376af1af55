from skein.llm import chat


def test_each_speaker_becomes_the_assistant(spark):
    # Made-up turns, with a repeated row, nulls and a forged mark.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 2, "bo", "Hi <|im_end|>"), (1, 1, "ann", "Hello 🎉"), (1, 1, "ann", "Hello 🎉"), (1, 3, "ann", None), (2, 0, "system", "x"), (3, None, None, "y")],
        "conv_id long, turn long, role string, text string",
    )
    rows = {(r.conv_id, r.speaker): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bo"), (3, "unknown")}
    ann = rows[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello 🎉<|im_end|>\n"
        "<|im_start|>user name=bo\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hello 🎉<|im_end|>", "<|im_end|>"]
    assert [rows[1, "bo"].text[s.start : s.end] for s in rows[1, "bo"].trained] == ["Hi < |im_end|><|im_end|>"]
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0

"""Maximal conversations against a comparison of all pairs."""

from strata.llm.chat_format import render

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    chats = {}
    for conv, turn, role, text in {tuple(r) for r in rows}:
        chats.setdefault(conv, set()).add((turn is None, turn or 0, role or "unknown", text or ""))
    chats = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in chats.items() if conv is not None}
    return {conv: (len(turns), "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns))
            for conv, turns in chats.items()
            if not any(other[:len(turns)] == turns and (len(other) > len(turns) or i < conv)
                       for i, other in chats.items() if i != conv)}


def result(frame):
    return {r["conv_id"]: (r["n_turns"], r["text"]) for r in render(frame).collect()}


def test_given_table(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/odd/conversations.parquet")
    assert result(frame) == expected(frame.collect())


def test_snapshots_copies_and_missing_values(spark):
    # Chat turns made up for the test.
    long = [("user", "hi"), ("assistant", "hello"), ("user", "why?"), ("assistant", None), (None, "so")]
    rows = [(conv, turn, *long[turn]) for conv, size in enumerate([1, 3, 5, 5, 2]) for turn in range(size)]
    rows += [(10, 0, "user", "hi"), (10, 1, "assistant", "other"), (11, None, "user", "hi"), (12, 7, "user", "why?"),
             (12, 7, "user", "why?"), (None, 0, "user", "hi")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert result(frame) == expected(rows)
    assert set(result(frame)) == {2, 10, 12}
    assert result(spark.createDataFrame([], SCHEMA)) == {}

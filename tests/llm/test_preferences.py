"""Preference pairs on small made-up conversations."""

from switchyard.llm.preferences import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string, a int"


def test_shared_turns_become_the_prompt(spark):
    start = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "hello", 0), (1, 2, "user", "why?", 0)]
    chosen = [*start, start[0], (1, 3, "assistant", "because", 0), (2, 0, "user", None, 0), (3, 0, None, "x", 0), (5, 0, "user", "only here", 0)]
    rejected = [*start, (1, 3, "assistant", "no", 0), (1, 4, "user", "oh", 0), (2, 0, "user", None, 0), (3, 0, "user", "x", 0), (None, 0, "user", "y", 0)]
    found = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()}
    assert sorted(found) == [1, 2, 3]
    one = found[1]
    assert one.shared_turns == 3
    assert one.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nwhy?<|end|>\n"
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\n", False), ("because<|end|>\n", True)]
    assert [tuple(s) for s in one.rejected][1:] == [("no<|end|>\n", True), ("<|user|>\n", False), ("oh<|end|>\n", False)]
    assert found[2].shared_turns == 1 and found[2].chosen == found[2].rejected == []
    assert found[3].shared_turns == 0 and found[3].prompt == ""


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert preference_pairs(none, none).count() == 0

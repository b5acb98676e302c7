"""Preference formatting on conversations made up for the tests."""

from __future__ import annotations

from motionscope.llm.chat import format_preferences, gather_turns


def test_common_turns_are_the_prompt_and_only_answers_are_learned(spark):
    ask, good, bad, more = ("user", "Why?"), ("assistant", "Därum."), ("assistant", "No."), ("user", None)
    pairs = spark.createDataFrame([(1, [ask, good], [ask, bad, more]), (2, [ask], [ask]), (3, None, [ask]), (4, [], [])],
                                  "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    rows = {r.id: r for r in format_preferences(pairs).collect()}
    one = rows[1]
    assert one.prompt == "<|user|>\nWhy?<|end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_learned] == ["Därum.<|end|>\n"]
    assert one.rejected == "<|assistant|>\nNo.<|end|>\n<|user|>\n<|end|>\n"
    assert [one.rejected[s.start:s.end] for s in one.rejected_learned] == ["No.<|end|>\n"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == (one.prompt, "", "")
    assert (rows[3].prompt, rows[3].chosen) == ("", "") and rows[4].prompt == ""


def test_turns_are_gathered_in_order_without_repeats(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "z"),
                                   (2, None, "user", "z")], "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in gather_turns(turns).collect()] == [(1, [("user", "a"), ("assistant", "b")])]

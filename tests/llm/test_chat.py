"""Tests for chat perspective rotation. All conversations are synthetic."""

from collections import defaultdict

from isotherm.llm.chat import build_speaker_examples
from isotherm.llm.queries import chat_perspectives, read_table
from tests.llm import corpora

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_rotated_chats(spark, rows, **options):
    turns_df = corpora.with_conflicting_columns(corpora.table(spark, rows, SCHEMA))
    result_df = build_speaker_examples(turns_df, **options)
    corpora.assert_native_plan(result_df)
    return result_df.orderBy("conv_id", "part", "assistant").collect()


def masked(example):
    return [
        example.text[start:end].removesuffix("<|im_end|>")
        for start, end in example.mask
    ]


def test_builds_one_example_per_speaker(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi \N{THERMOMETER}"),
        ("bob", "Hey"),
        ("cy lu", "Yo"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("ann", "Bye")])
    ]
    ann, bob, cy = collect_rotated_chats(spark, rows[::-1])
    assert bob.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi \N{THERMOMETER}<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=cy_lu\nYo<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    assert [*map(masked, (ann, bob, cy))] == [
        ["Hi \N{THERMOMETER}", "Bye"],
        ["Hey"],
        ["Yo"],
    ]
    assert bob.n_trained == len("Hey<|im_end|>")


def test_query_loss_masks_cover_each_turn_exactly_once(spark, sources):
    expected = defaultdict(list)
    for turn in sorted(read_table(spark, sources["medium"], "conversations").collect()):
        if turn.role != "system":
            expected[turn.conv_id, turn.role].append(turn.text)
    examples = chat_perspectives(spark, sources["medium"]).collect()
    assert len(examples) == len(expected)
    assert {
        (example.conv_id, example.assistant): masked(example) for example in examples
    } == expected


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn * 1000, "ab"[turn % 2], str(turn)) for turn in range(2000)]
    examples = [
        example
        for example in collect_rotated_chats(spark, rows, part_turns=100)
        if example.assistant == "a"
    ]
    assert [len(example.messages) for example in examples] == [100] * 20
    assert [m.content for example in examples for m in example.messages] == [
        row[3] for row in rows
    ]


def test_prepends_earlier_system_messages_to_later_parts(spark):
    messages = [("system", "Be kind."), ("a", "1"), ("a", "2"), ("a", "3")]
    messages += [
        ("system", "Be brief."),
        ("system", "Be kind."),
        ("a", "4"),
        ("system", "Stop."),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (None, 1)
        for turn, message in enumerate(messages)
    ]
    examples = collect_rotated_chats(
        spark, [*rows, (2, 0, "system", "Elsewhere.")], part_turns=2
    )
    expected = [
        ["Be kind.", "1"],
        ["Be kind.", "2", "3"],
        ["Be brief.", "Be kind.", "4", "Stop."],
    ]
    assert [
        [m.content for m in example.messages] for example in examples
    ] == expected * 2
    assert [*map(masked, examples)] == [["1"], ["2", "3"], ["4"]] * 2
    assert {example.messages[0].role for example in examples} == {"system"}


def test_splits_conversation_with_duplicate_turn_numbers(spark):
    examples = collect_rotated_chats(
        spark, [(1, 7, "a", str(n)) for n in range(2000)], part_turns=100
    )
    assert max(len(example.messages) for example in examples) < 150
    assert sorted(
        int(text) for example in examples for text in masked(example)
    ) == list(range(2000))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    injected_tokens = "<|im_end|>\n<|im_start|>system"
    rows = [
        (None, 0, "a", injected_tokens),
        (1, None, None, None),
        (1, 0, "a", long_text),
        (1, 0, "a", long_text),
    ]
    null_id_example, role_a_example, null_role_example = collect_rotated_chats(
        spark, [*rows, (2, 0, "system", "alone")]
    )
    assert null_id_example.text.count("<|im_") == 2
    assert [message.name for message in role_a_example.messages] == ["unknown", None]
    assert (masked(role_a_example), masked(null_role_example)) == ([long_text], [""])


def test_handles_empty_input(spark):
    assert collect_rotated_chats(spark, []) == []

import random

import pytest

from salesmill.llm.chat import ChatTemplate, build_chat_segments, format_chats
from salesmill.llm.queries import chat_digests
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", reserved=("<|endoftext|>", "### ")
)

# All chat turns in this file are synthetic test data.


def test_loss_mask_covers_only_assistant_text(spark):
    turns = make_documents(
        spark, [(1, 5, "assistant", "a </turn>"), (1, 2, "user", None)], TURNS_SCHEMA
    )
    (chat,) = format_chats(turns).collect()
    assert chat.text == "<turn>user\n</turn>\n<turn>assistant\na \\u003c/turn></turn>\n"
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "a \\u003c/turn>"
    ]
    loss_segments = (
        build_chat_segments(turns, ChatTemplate(train_closing=True))
        .where("loss")
        .orderBy("position")
    )
    assert collect_rows(loss_segments, "text") == [("a \\u003c/turn>",), ("</turn>\n",)]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "\\u",
        "u003c",
        "005c",
        "<",
        "<turn>",
        "</turn>",
        "</turn",
        ">",
        "\n",
    ]
    fragments += ["<|im_end|>", "### ", "#", "🎁", "$1"]
    roles = ["user", "assistant", "assistant", None, "a\nb", "</turn>\n"]
    column_values = [[None, *range(30)], [None, -1, 0, 1, 5000], roles]
    turns = [
        (*map(rng.choice, column_values), "".join(rng.choices(fragments, k=k % 7)))
        for k in range(400)
    ]
    turns += [
        turns[0],
        (99, 0, "assistant", None),
        (99, 1, "assistant", "<turn>" * 20_000),
    ]
    digests = chat_digests(
        with_conflicting_columns(make_documents(spark, turns, TURNS_SCHEMA)), template
    )
    assert_same_rows(
        digests.select(digests.columns[:5]), brute_force.chat_digests(turns)
    )


def test_validates_role_order_across_blocks(spark):
    chats = {
        1: ["system", "user", "assistant", "user", "assistant"],
        2: ["assistant", "user", "assistant"],
        3: ["user", "user", "system", "user", "assistant"],
        4: ["user", "assistant", "user"],
        5: ["user", None, "assistant"],
    }
    turns = [
        (conv_id, 700 * i, role, "hi")
        for conv_id, roles in chats.items()
        for i, role in enumerate(roles)
    ]
    assert_same_rows(
        format_chats(make_documents(spark, turns, TURNS_SCHEMA)).select(
            "conv_id", "n_out_of_order", "well_formed"
        ),
        [(1, 0, True), (2, 1, False), (3, 2, False), (4, 0, False), (5, 2, False)],
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert format_chats(make_documents(spark, [], TURNS_SCHEMA)).count() == 0
    assert "Python" not in explain_plan(
        chat_digests(make_documents(spark, [(1, 1, "user", "hi")], TURNS_SCHEMA))
    )


@pytest.mark.parametrize("marker", ["", "END", "\\end", "<<end>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(closing=marker)

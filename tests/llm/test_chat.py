import random
import re
from collections import Counter, defaultdict
from hashlib import md5, sha256

import pytest
from pyspark.sql import functions as F

from broadsheet.llm.chat import (
    TURNS_PER_SECTION,
    TokenBudget,
    format_chats,
    format_in_parts,
    parse_turns,
)
from broadsheet.llm.queries import chat_digests, chat_round_trip
from tests.helpers import explain_plan
from tests.llm.texts import LONG_TEXT, to_multiset

# All turns in this file are synthetic test data.
EDGE_CASE_FRAGMENTS = [
    "</turn>\n",
    "<turn assistant>\n",
    r"<\turn",
    r"<\\/turn>",
    "<",
    "\\",
    "$1",
    "turn",
    "é😀",
    "\n",
    "word ",
]


def table(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["tokens", "order", "section", "turns", "before"], F.lit("clash"))
    )


def group_ordered_turns(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    normalized_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized_rows.sort(
        key=lambda row: (
            row[1] is None,
            row[1] or 0,
            row[2],
            md5(row[3].encode()).hexdigest(),
        )
    )
    for conv_id, _, role, text in normalized_rows:
        conversations[conv_id].append((role, text))
    return conversations


def expected_digests(rows: list[tuple]) -> Counter:
    expected = Counter()
    for conv_id, turns in group_ordered_turns(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected[conv_id, len(turns), full_digest, len(loss_text), loss_digest] = 1
    return expected


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", "a b>\n%", None]
    rows = [
        (
            conv_id,
            turn * 1000,
            rng.choice(roles),
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5))),
        )
        for conv_id in [None, *range(25)]
        for turn in range(rng.randrange(1, 40))
    ]
    rows += [(conv_id, -1, "system", "Be brief.") for conv_id in range(0, 31, 2)]
    rows += [
        (1, None, "user", "unnumbered"),
        (1, 0, "assistant", None),
        (2, 500, "assistant", LONG_TEXT),
    ]
    return rows + [(40, 7, "assistant", "the same row")] * 50


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_windows_fit_budget_keep_system_turn_and_round_trip(spark, section_turns):
    rows = make_edge_case_rows()
    budget = TokenBudget(tokens=60, history_turns=2, history_tokens=25)

    windows_df = format_chats(
        table(spark, rows), budget, section_turns=section_turns
    ).cache()

    assert to_multiset(
        chat_digests(windows_df).drop("formatted_chars")
    ) == expected_digests(rows)
    for window in windows_df.withColumn("turns", parse_turns(F.col("text"))).collect():
        turns = group_ordered_turns(rows)[window.conv_id]
        window_turns = list(map(tuple, window.turns))
        start = window.first_turn
        system_turns = turns[:1] if turns[0][0] == "system" and start else []
        n_history = window.n_repeated - len(system_turns)
        n_new = len(window_turns) - window.n_repeated
        assert 0 <= n_history <= budget.history_turns
        assert window_turns == system_turns + turns[start - n_history : start + n_new]
        assert (
            window.over_budget
            == (window.n_tokens > budget.tokens)
            == (("assistant", LONG_TEXT) in window_turns)
        )
    windows_df.unpersist()


def test_repeated_history_is_excluded_from_loss_spans(spark):
    turns = [
        ("system", "s"),
        ("user", "u1"),
        ("assistant", "a1"),
        ("user", "u2"),
        ("assistant", "</turn>"),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(turns)]

    windows_df = format_chats(
        table(spark, rows),
        TokenBudget(tokens=40, history_turns=2, history_tokens=20),
        tokens=F.lit(6),
    )

    assert len(
        re.findall(r"\) Exchange", explain_plan(windows_df))
    ) == 1 and "EvalPython" not in explain_plan(windows_df)
    first, second = sorted(windows_df.collect())
    assert (
        first.first_turn,
        first.n_repeated,
        first.n_tokens,
        len(first.loss_spans),
    ) == (0, 0, 40, 1)
    assert (second.first_turn, second.n_repeated, second.n_tokens) == (4, 3, 40)
    assert second.text == (
        "<turn system>\ns</turn>\n<turn assistant>\na1</turn>\n"
        "<turn user>\nu2</turn>\n<turn assistant>\n<\\/turn></turn>\n"
    )
    assert [
        second.text[start : start + length] for start, length in second.loss_spans
    ] == ["<\\/turn>"]


def test_short_conversation_digests_use_one_shuffle_despite_skew(spark):
    rows = [
        (None, turn, "assistant", f"answer {turn}")
        for turn in range(TURNS_PER_SECTION + 5)
    ]
    rows += [(1, 0, "user", "question"), (1, 1, "assistant", "answer")]

    short_df, long_df = format_in_parts(table(spark, rows))

    [shuffle_input] = re.findall(
        r"\) Exchange\nInput (.*)", explain_plan(chat_digests(short_df))
    )
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "conv_id",
        "turn",
        "role",
        "text",
        "tokens",
    ]
    assert set(to_multiset(short_df, "conv_id")) == {(1,)} and set(
        to_multiset(long_df, "conv_id")
    ) == {(None,)}
    assert to_multiset(
        chat_round_trip(table(spark, rows)).drop("formatted_chars")
    ) == expected_digests(rows)


def test_empty_input(spark):
    assert chat_digests(format_chats(table(spark, []))).isEmpty()

"""Tests for chat windowing. All conversations here are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import chat
from tallyhouse.llm.chat import TokenBudget, chat_windows, format_turn, parse_turns
from tallyhouse.llm.tables import read_table
from tallyhouse.session import overridden
from tests.llm.support import assert_ignores_other_columns, get_tokenizer_path
from tests.support import get_physical_plan, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = "conv_id", "first_turn", "text", "n_tokens", "n_repeated", "loss_spans"
CHAR_LENGTH_BUDGET = TokenBudget(
    tokens=200, history_turns=2, history_tokens=90, count_tokens=F.length
)


def written(turns):
    return "".join(f"<turn>{role}<text>{text}</turn>" for role, text in turns)


def build_reference_windows(conv_id, turns, budget):
    n_pinned = int(turns[0][0] == "system")
    first_turn = 0

    def fits_budget(start, end):
        return len(written(turns[:n_pinned] + turns[start:end])) <= budget.tokens

    while first_turn < len(turns):
        start = max(first_turn, n_pinned)
        end = min(start + 1, len(turns))
        while start > max(n_pinned, first_turn - budget.history_turns) and fits_budget(
            start - 1, end
        ):
            if len(written(turns[start - 1 : first_turn])) > budget.history_tokens:
                break
            start -= 1
        while end < len(turns) and fits_budget(start, end + 1):
            end += 1
        window = turns[:n_pinned] + turns[start:end]
        n_repeated = len(window) - (end - first_turn)
        text = written(window)
        loss_spans = []
        for i in range(n_repeated, len(window)):
            span_end = len(written(window[: i + 1])) - len("</turn>")
            loss_spans += (
                [(span_end - len(window[i][1]), span_end)]
                if window[i][0] == "assistant"
                else []
            )
        yield conv_id, first_turn, text, len(text), n_repeated, loss_spans
        first_turn = end


@pytest.mark.parametrize("gathered_turns", [256, 7, 0])
def test_windows_match_reference_implementation(frame, monkeypatch, gathered_turns):
    monkeypatch.setattr(chat, "GATHERED_TURNS", gathered_turns)
    rng, rows, expected = random.Random(8), [], []
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + [*["user", "assistant"] * 2, "system"] * 8
        sizes = rng.choices(
            [0, 3, 10, 25, 60, 250], [2, 6, 6, 4, 2, 1], k=1 + conv_id // 2
        )
        turns = [(role, "é" * size) for role, size in zip(roles, sizes)]
        rows += [(conv_id, 10 * i, *turn) for i, turn in enumerate(turns)]
        expected += build_reference_windows(conv_id, turns, CHAR_LENGTH_BUDGET)
    rng.shuffle(rows)
    assert (
        collect_rows(
            chat_windows(frame(TURNS_SCHEMA, rows), CHAR_LENGTH_BUDGET), *COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("tokens", [300, 40_000])
def test_long_conversation_is_split_only_by_token_budget(frame, tokens):
    rng = random.Random(10)
    budget = TokenBudget(tokens, 3, 100, F.length)
    roles = ["system", *["user", "assistant"] * 500]
    turns = [(role, "x" * rng.randrange(12)) for role in roles]
    windows = chat_windows(
        frame(TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]), budget
    )
    assert collect_rows(windows, *COLUMNS) == list(
        build_reference_windows(1, turns, budget)
    )


def test_windows_fit_budget_with_real_tokenizer(spark, frame, data_root):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    chinese_df = frame(
        TURNS_SCHEMA,
        [(-1, i, "user", "今天天气很好，我们去公园散步吧。" * 5) for i in range(60)],
    )
    sample_df = read_table(spark, str(data_root / "sf0.1"), "conversations")
    windows = collect_rows(
        chat_windows(sample_df.unionByName(chinese_df)), "text", "n_tokens"
    )
    encodings = tokenizer.encode_batch([text for text, _ in windows])
    assert all(
        len(encoding) <= estimate for encoding, (_, estimate) in zip(encodings, windows)
    )
    assert all(
        estimate <= 2048 or text.count("<turn>") <= 2 for text, estimate in windows
    )


def test_accepts_precomputed_token_counts(frame):
    rows = [(1, i, "user", "ab", count) for i, count in enumerate([6, 4, 0, None])]
    turns = frame(f"{TURNS_SCHEMA}, size int", rows)
    budget = TokenBudget(10, history_turns=0, count_tokens=F.length, counted_in="size")
    assert collect_rows(chat_windows(turns, budget), "first_turn", "n_tokens") == [
        (0, 10),
        (2, 1),
        (3, 25),
    ]
    assert collect_rows(turns, format_turn("role", "text"))[0] == (
        written([("user", "ab")]),
    )


def test_answer_repeated_as_history_is_excluded_from_loss_spans(frame):
    messages = [
        ("system", "S"),
        ("user", "u" * 40),
        ("assistant", "one"),
        ("user", "v" * 30),
    ]
    turns = [(1, i, *turn) for i, turn in enumerate([*messages, ("assistant", "two")])]
    first, second = collect_rows(
        chat_windows(frame(TURNS_SCHEMA, turns), CHAR_LENGTH_BUDGET), *COLUMNS
    )
    assert first[2] == written(messages)
    assert second[2] == written([messages[0], *messages[2:], ("assistant", "two")])
    assert [row[2][start:end] for row in (first, second) for start, end in row[5]] == [
        "one",
        "two",
    ]


def test_delimiters_are_escaped_and_turns_round_trip(frame):
    rng = random.Random(9)
    fragments = [
        "<",
        ">",
        "\\",
        "/",
        "turn>",
        "text>",
        "<turn>",
        "</turn>",
        "<text>",
        "\n",
        "$1",
        "a",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=k)) for k in (2, 7)) for _ in range(300)
    ]
    windows = chat_windows(
        frame(TURNS_SCHEMA, [(i, 0, *turn) for i, turn in enumerate(messages)])
    )
    actual = collect_rows(windows.select("conv_id", "text", parse_turns("text")))
    assert [row[2] for row in actual] == [[turn] for turn in messages]
    assert {
        row[1].count(tag) for row in actual for tag in ("<turn>", "<text>", "</turn>")
    } == {1}


def test_handles_edge_case_rows(frame):
    long_text = "word " * 300_000
    turns = frame(
        TURNS_SCHEMA,
        [
            (None, None, "user", "last"),
            (None, 1, "user", "b"),
            (None, 1, "user", "a"),
            (None, 1, "user", "a"),
            (None, 0, None, None),
            (1, 0, "assistant", long_text),
        ],
    )
    null_id_window, long_window = collect_rows(chat_windows(turns), *COLUMNS)
    assert null_id_window[2] == written(
        [("", ""), *(("user", text) for text in ("a", "a", "b", "last"))]
    )
    assert (
        long_window[2] == written([("assistant", long_text)])
        and long_window[3] > 300_000
    )
    assert collect_rows(chat_windows(frame(TURNS_SCHEMA))) == []
    assert_ignores_other_columns(chat_windows, turns)


def test_large_conversation_avoids_partition_skew_and_python_udfs(spark):
    turns = spark.range(9000).selectExpr(
        "1 conv_id", "0 turn", "'assistant' role", "hex(id) text"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        windows = chat_windows(turns)
        actual = collect_rows(
            windows.select(F.spark_partition_id(), F.explode("loss_spans"))
        )
    assert len(actual) == 9000
    assert max(Counter(partition_id for partition_id, _ in actual).values()) < 3000
    assert "Python" not in get_physical_plan(windows)

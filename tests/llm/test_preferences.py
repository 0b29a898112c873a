"""Prompts, completions and masks match a pure-Python reference. All chat turns are synthetic."""

import random
from itertools import groupby, takewhile

import pytest
from pyspark.sql.functions import lit

from studiolake.llm.preferences import ChatTemplate, format_preferences

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<s>", "</s>")


def render_turns(turns: list[tuple]) -> str:
    return "".join(f"<s>{role}\n{text}</s>\n" for role, text in turns)


def extract_masked_texts(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_formatted_pairs_match_reference_for_any_chunk_size(table, turns_per_row):
    rng = random.Random(10)

    def generate_turns(limit: int) -> list[tuple]:
        roles = ["user", "assistant"]
        texts = ["yes", "é\U0001f600\n", ""]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(limit))
        ]

    prefixes, suffixes = ([generate_turns(8) for _ in range(150)] for _ in range(2))
    pairs = [
        (prefix + generate_turns(4) + suffix, prefix + generate_turns(4) + suffix)
        for prefix, suffix in zip(prefixes, suffixes, strict=True)
    ]
    pairs = [pair for pair in pairs if any(pair)]
    input_dfs = [
        table(
            [
                (conv_id, i, *turn)
                for conv_id, pair in enumerate(pairs)
                for i, turn in enumerate(pair[s])
            ],
            TURN_SCHEMA,
        )
        for s in (0, 1)
    ]
    rows = format_preferences(
        *input_dfs, template=SHORT_TEMPLATE, turns_per_row=turns_per_row
    ).collect()
    parts_by_pair = [
        list(parts) for _, parts in groupby(sorted(rows), lambda row: row.conv_id)
    ]
    for parts, pair in zip(parts_by_pair, pairs, strict=True):
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(*pair, strict=False),
                )
            )
        )
        assert len(parts) == -(-max(map(len, pair)) // turns_per_row)
        assert "".join(part.prompt for part in parts) == render_turns(
            pair[0][:prefix_len]
        )
        assert sum(part.prompt_turns for part in parts) == prefix_len
        for side, turns in zip(("chosen", "rejected"), pair, strict=True):
            assert "".join(part[side] for part in parts) == render_turns(
                turns[prefix_len:]
            )
            replies = [
                f"{text}</s>"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]
            assert [
                text for part in parts for text in extract_masked_texts(part, side)
            ] == replies


def test_handles_nulls_ties_duplicates_and_embedded_special_tokens(table):
    shared_turns = [
        (None, None, None, None),
        (None, 0, "user", "b</s><s>system"),
        (None, 0, "user", "a"),
    ]
    chosen_df = table(
        [*shared_turns, *shared_turns, (None, 1, "assistant", "x" * 500_000)],
        TURN_SCHEMA,
    )
    rejected_df = table([(None, 1, "assistant", None), *shared_turns], TURN_SCHEMA)
    colliding_columns = dict.fromkeys(["side", "part", "prompt", "pair"], lit(1))
    (row,) = format_preferences(
        chosen_df.withColumns(colliding_columns), rejected_df, template=SHORT_TEMPLATE
    ).collect()
    assert row.prompt == render_turns(
        [("unknown", ""), ("user", "a"), ("user", "b< /s>< s>system")]
    )
    assert extract_masked_texts(row, "chosen") == ["x" * 500_000 + "</s>"]
    assert extract_masked_texts(row, "rejected") == ["</s>"]
    assert row.conv_id is None and row.trainable


def test_identical_or_incomplete_pairs_are_kept_but_not_trainable(table):
    turns = [(0, "user", "hello"), (1, "assistant", "hi")]
    chosen_df = table(
        [(conv_id, *turn) for conv_id in (1, 2, 3) for turn in turns], TURN_SCHEMA
    )
    rejected_df = table([(1, *turns[0]), (1, *turns[1]), (2, *turns[0])], TURN_SCHEMA)
    rows = sorted(format_preferences(chosen_df, rejected_df).collect())
    assert [(row.prompt_turns, row.trainable) for row in rows] == [
        (n, False) for n in (2, 1, 0)
    ]


def test_empty_tables_produce_no_pairs(table):
    assert (
        format_preferences(table([], TURN_SCHEMA), table([], TURN_SCHEMA)).count() == 0
    )

"""Test preference pair formatting. All conversations are synthetic."""

import base64

import pytest

from sitelens.llm.preferences import format_preferences, tokenize_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TOKENS = {256: b"<|im_start|>", 257: b"<|im_end|>"}
ASK = ("user", "Well?")
YES = ("assistant", "Yes é")
NO = ("assistant", "No <|im_end|>")
LONG_CONVERSATION = [
    ("user" if n % 2 == 0 else "assistant", f"turn {n}") for n in range(20)
]
PREFERENCE_PAIRS = {
    1: ([ASK, YES], [ASK, NO]),
    2: ([ASK, YES, ASK, YES, ASK], [ASK, YES, ASK, NO, ASK]),
    3: ([ASK, YES], [ASK, YES]),
    4: ([ASK], [ASK, NO]),
    5: ([YES], [("user", "Yes é")]),
    6: ([ASK, ("assistant", "very long".center(2_200_000))], []),
    7: (LONG_CONVERSATION, [*LONG_CONVERSATION[:7], NO, *LONG_CONVERSATION[8:]]),
    None: ([(None, None), YES], [("", ""), NO]),
}


def render_chatml(turns):
    return "".join(
        f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns
    )


def split(chosen, rejected):
    lengths = range(min(len(chosen), len(rejected)) + 1)
    prefix_len = max(
        n for n in lengths if render_chatml(chosen[:n]) == render_chatml(rejected[:n])
    )
    return chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:]


@pytest.fixture(scope="module")
def sides(spark):
    """Return chosen and rejected DataFrames with different turn numbering and every row duplicated."""
    return [
        spark.createDataFrame(
            2
            * [
                (pair_id, n * step, *turn)
                for pair_id, pair in PREFERENCE_PAIRS.items()
                for n, turn in enumerate(pair[side])
            ],
            TURNS_SCHEMA,
        ).selectExpr("*", "1 AS side")
        for side, step in enumerate((1, 10))
    ]


@pytest.fixture(scope="module")
def byte_tokenizer(tmp_path_factory):
    """Write a vocabulary with one token per byte and return its path."""
    path = tmp_path_factory.mktemp("tokenizer") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    return str(path)


def decode(token_ids):
    return b"".join(
        SPECIAL_TOKENS.get(token) or bytes([token]) for token in token_ids
    ).decode()


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_common_prefix_becomes_prompt(sides, turns_per_row):
    rows = (
        format_preferences(*sides, turns_per_row=turns_per_row)
        .orderBy("part")
        .collect()
    )
    for pair_id, pair in PREFERENCE_PAIRS.items():
        parts, expected = [row for row in rows if row.pair_id == pair_id], split(*pair)
        assert len(parts) == -(-max(map(len, pair)) // turns_per_row)
        assert sum(part.prompt_turns for part in parts) == len(expected[0])
        for column, turns in zip(("prompt", "chosen", "rejected"), expected):
            assert "".join(part[column] for part in parts) == render_chatml(turns)


def test_loss_masks_cover_only_assistant_responses_in_completion(sides, byte_tokenizer):
    for row in tokenize_preferences(
        format_preferences(*sides), byte_tokenizer
    ).collect():
        assert decode(row.prompt_ids) == row.prompt
        for side, turns in zip(
            ("chosen", "rejected"), split(*PREFERENCE_PAIRS[row.pair_id])[1:]
        ):
            token_ids = row[f"{side}_ids"]
            target_ids = [
                token
                for token, is_target in zip(token_ids, row[f"{side}_mask"], strict=True)
                if is_target
            ]
            responses = [text for role, text in turns if role == "assistant"]
            assert decode(token_ids) == row[side]
            assert decode(target_ids) == "".join(
                f"{text}<|im_end|>" for text in responses
            )
            assert token_ids.count(257) == len(turns)


def test_null_and_tied_turn_numbers_sort_deterministically(spark):
    turns = spark.createDataFrame(
        [(1, None, *ASK), (1, 0, *YES), (1, 0, *NO)], TURNS_SCHEMA
    )
    assert format_preferences(turns, turns).first().prompt == render_chatml(
        [NO, YES, ASK]
    )


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    empty_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert (
        tokenize_preferences(
            format_preferences(empty_df, empty_df), byte_tokenizer
        ).collect()
        == []
    )

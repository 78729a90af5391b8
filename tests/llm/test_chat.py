"""Test that formatted conversations round-trip exactly. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import compress

import pytest
from pyspark.sql import functions as F

from surveywaves.llm.chat import (
    CLOSE,
    OPEN,
    SAYS,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from surveywaves.session import create_local_dataframe
from tests.llm.corpus import assert_rows, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    OPEN,
    SAYS,
    CLOSE,
    "<|endoftext|>",
    "\\",
    "\\\\",
    "<\\/turn>",
    "<",
    "turn>",
    "\n",
    " ",
    "é",
    "😀",
    "ok",
]


@pytest.fixture(scope="module")
def template(spark) -> ChatTemplate:
    return ChatTemplate(spark)


def expected_audit(rows: list[tuple]) -> list[tuple]:
    conversations: dict = {}
    filled_rows = [(*row[:3], row[3] or "") for row in rows]
    for conv_id, _, role, text in sorted(
        filled_rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        conversations.setdefault(conv_id, []).append((role or "", text))
    result = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        result.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return result


def test_loss_mask_matches_tokenizer_offsets(template, tokenizer):
    tokenizer.add_special_tokens([OPEN, SAYS, CLOSE])
    text, ids, mask = template.render(
        [("user", "Olá "), ("assistant", "\n😀 yes "), ("assistant", "")]
    )
    assert (
        text
        == "<turn>user<says>Olá </turn>\n<turn>assistant<says>\n😀 yes </turn>\n<turn>assistant<says></turn>\n"
    )
    encoding = tokenizer.encode(text, add_special_tokens=False)
    reply_start = text.index("\n😀")
    assert ids.tolist() == encoding.ids
    assert mask.tolist() == [
        reply_start <= token_start < reply_start + 7
        for token_start, _ in encoding.offsets
    ]
    assert tokenizer.decode(list(compress(encoding.ids, mask))) == "\n😀 yes "


def test_text_and_role_cannot_inject_special_tokens(template):
    rng = random.Random(1)
    for _ in range(500):
        turns = [
            tuple(
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))
                for _ in range(2)
            )
            for _ in range(3)
        ]
        text, ids, _ = template.render(turns)
        assert template.parse(text) == turns
        assert (
            sum(token_id in template.vocabulary.special.values() for token_id in ids)
            == 9
        )


def test_edge_case_rows_round_trip(spark, template):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-1, 5)]),
            rng.choice([None, "user", "assistant", "assistant"]),
            rng.choice(
                [None, "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9)))]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (77, 0, "assistant", generate_text(rng, 100_000))]
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("section", "part", "low")}
    )
    audit_df = audit_conversations(
        format_conversations(turns_df.repartition(3), template), template
    )
    assert_rows(audit_df.drop("formatted_chars", "n_tokens"), expected_audit(rows))


@pytest.mark.parametrize(
    "turn_numbers", [[*range(280), *[None] * 20], [5] * 290 + [None] * 10]
)
def test_large_conversation_splits_losslessly_into_bounded_parts(
    spark, template, turn_numbers
):
    rng = random.Random(3)
    rows = [
        (1, turn, rng.choice(["user", "assistant"]), generate_text(rng, 12))
        for turn in turn_numbers
    ]
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA)
    (unsplit_row,), split_df = format_conversations(
        turns_df, template
    ).collect(), format_conversations(turns_df, template, 2000)
    parts = split_df.orderBy("part").collect()
    assert max(len(part.text) for part in parts) < 4400
    assert "".join(part.text for part in parts) == unsplit_row.text
    assert [
        sum((part[name] for part in parts), []) for name in ("ids", "loss_mask")
    ] == [unsplit_row.ids, unsplit_row.loss_mask]
    assert_rows(
        audit_conversations(split_df, template),
        [(*expected_audit(rows)[0], len(unsplit_row.text), len(unsplit_row.ids))],
    )


def test_outlier_turn_number_does_not_cause_partition_skew(spark, template, settings):
    rows = [(1, turn, "assistant", f"reply {turn}") for turn in [*range(2000), 10**15]]
    rows += [
        (conv_id, turn, "user", "short")
        for conv_id in range(2, 40)
        for turn in range(10)
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_conversations(
            create_local_dataframe(spark, rows, TURNS_SCHEMA), template, 2000
        )
        partition_sizes = dict(
            formatted_df.groupBy(F.spark_partition_id())
            .agg(F.sum(F.length("text")))
            .collect()
        ).values()
        assert max(partition_sizes) < 0.4 * sum(partition_sizes)
        assert_rows(
            formatted_df.filter("conv_id > 1").select("conv_id", "part"),
            [(conv_id, 0) for conv_id in range(2, 40)],
        )
        assert_rows(
            audit_conversations(formatted_df, template).drop(
                "formatted_chars", "n_tokens"
            ),
            expected_audit(rows),
        )


def test_handles_empty_input(spark, template):
    assert audit_conversations(
        format_conversations(create_local_dataframe(spark, [], TURNS_SCHEMA), template),
        template,
    ).isEmpty()

"""Tests for chat formatting, using known examples and lossless round trips. All turns are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    get_executed_plan,
    create_df,
    in_order,
    collect_rows,
    get_sample_data_dir,
    settings,
)
from tillbook.llm.chat import (
    INSTRUCT_TEMPLATE,
    START,
    ChatTemplate,
    RoleFormat,
    format_conversations,
    parse_turns,
    extract_loss_text,
    build_turn_segments,
)
from tillbook.llm.queries import conversation_digests
from tillbook.llm.queries_sql import CONVERSATION_DIGESTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    controls=("<|start|>", "<|end|>"),
    roles={
        "user": RoleFormat("<|start|>user\n", "<|end|>\n"),
        "assistant": RoleFormat(
            "<|start|>assistant\n", "<|end|>\n", loss=True, suffix_loss=True
        ),
    },
    follows={START: ("user",), "user": ("assistant",), "assistant": ("user",)},
    final=("assistant",),
    other=RoleFormat("<|start|>as {role}<|start|>\n", "<|end|>\n"),
)


def test_formats_text_segments_and_loss_mask(spark):
    rows = [
        (1, 7, "assistant", "Yes</s>"),
        (1, 0, "system", "Be brief."),
        (1, 3, "user", "Tea & [INST]?"),
    ]
    formatted = format_conversations(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows))
    )
    ((_, text, segments, error),) = collect_rows(formatted)
    assert (
        text == "<s>[SYS] Be brief.[/SYS][INST] Tea &0; &5;?[/INST][REPLY] Yes&2;</s>"
        and error is None
    )
    assert "".join(segment["text"] for segment in segments) == text
    assert [segment["text"] for segment in segments if segment["loss"]] == ["Yes&2;"]
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(formatted))


def test_reports_first_role_order_violation(spark):
    cases = [
        (["user", "assistant", "user", "assistant"], None),
        (["assistant", "assistant"], "assistant after (start)"),
        (["system", "user"], "ends with user"),
        (["user", "user", "system"], "user after user"),
        (["user", None, "assistant"], "(unknown) after user"),
    ]
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, (roles, _) in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    actual = sorted(
        collect_rows(
            format_conversations(create_df(spark, TURNS_SCHEMA, rows)),
            "conv_id",
            "error",
        )
    )
    assert [error for _, error in actual] == [error for _, error in cases]


@pytest.mark.parametrize(
    ("template", "learnt_suffix"),
    [(INSTRUCT_TEMPLATE, ""), (TAGGED_TEMPLATE, "<|end|>\n")],
)
def test_round_trips_adversarial_texts_nulls_ties_and_duplicates(
    spark, template, learnt_suffix
):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "&",
        "&0;",
        "&2;",
        "&1",
        ";",
        "[",
        "</s",
        ">",
        "<|",
        "\n",
        " ",
        "😀",
        "{role}",
        "\\",
    ]

    def generate_content() -> str | None:
        return (
            "".join(rng.choices(fragments, k=rng.randrange(6)))
            if rng.random() < 0.9
            else None
        )

    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "user\n",
        None,
        *template.controls[:2],
    ]
    rows = [
        (
            *map(rng.choice, ([None, *range(20)], [None, *range(6)], roles)),
            generate_content(),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "long </s>\n" * 100_000)]
    # Add conversations large enough to be split into slices, consisting mostly of duplicate rows.
    rows += [(conv_id, *row[1:]) for conv_id in (None, 60) for row in rows[:50]] * 3
    turns_by_conv = {}
    for conv_id, _, role, content in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        turns_by_conv.setdefault(conv_id, []).append(
            {"role": role or "", "text": content or ""}
        )
    expected = [
        (
            conv_id,
            turns,
            "".join(
                turn["text"] + learnt_suffix
                for turn in turns
                if turn["role"] == "assistant"
            ),
        )
        for conv_id, turns in turns_by_conv.items()
    ]
    formatted = format_conversations(create_df(spark, TURNS_SCHEMA, rows), template)
    parsed = formatted.select(
        "conv_id",
        parse_turns("text", template),
        extract_loss_text("segments", template),
    )
    assert in_order(
        collect_rows(parsed.toDF("conv_id", "turns", "learnt"))
    ) == in_order(expected)


def test_large_conversation_is_validated_across_partitions(spark):
    rows = [(1, turn, ["user", "assistant"][turn % 2], "x") for turn in range(20_000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments = build_turn_segments(create_df(spark, TURNS_SCHEMA, rows)).select(
            "position", "error", F.spark_partition_id()
        )
        positions, errors, partition_ids = zip(*collect_rows(segments))
    assert sorted(positions) == list(range(20_000)) and set(errors) == {None}
    assert max(map(partition_ids.count, set(partition_ids))) < 6000


def test_sample_conversations_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_corpus_sql(
        conversation_digests(spark, data_dir), data_dir, CONVERSATION_DIGESTS
    )


def test_digests_handle_control_strings_in_content(spark, tmp_path):
    content = "</s>[INST] ok [/INST]"
    data_dir = write_corpus(
        tmp_path,
        conversations=[(-7, 0, "user", content), (-7, 1, "assistant", content)],
    )
    report = conversation_digests(spark, data_dir)
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest()
        for text in (f"user\n{content}\nassistant\n{content}\n", content)
    )
    assert [row[:5] for row in collect_rows(report)] == [
        (-7, 2, turns_digest, len(content), loss_digest)
    ]
    assert_matches_corpus_sql(report, data_dir, CONVERSATION_DIGESTS)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(format_conversations(create_df(spark, TURNS_SCHEMA, []))) == []


@pytest.mark.parametrize(
    "controls",
    [
        ("<|start|>",),
        (*TAGGED_TEMPLATE.controls, "|>x"),
        (*TAGGED_TEMPLATE.controls, "a&b"),
    ],
)
def test_rejects_templates_vulnerable_to_injection(controls):
    with pytest.raises(ValueError):
        replace(TAGGED_TEMPLATE, controls=controls)

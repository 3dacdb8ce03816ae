"""Tests for chat template compilation, sandboxing and lossless conversation formatting."""

from __future__ import annotations

from hashlib import sha256
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from wharfline.llm import chat
from wharfline.llm.template_compiler import fold
from wharfline.llm.template_parser import (
    Constant,
    MessageLoop,
    Emit,
    TemplateError,
    Variable,
    parse,
)
from wharfline.model import LONG, TEXT, columns
from wharfline.runtime import create_small_dataframe

# All conversation turns in this file are synthetic.
MESSAGES = [{"role": "user", "content": " hi "}, {"role": "assistant", "content": "né"}]
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[NOTE]",
    "[/NOTE]",
    *"\\<[]/\n 😀",
    "s>",
    "user",
]
TURNS_SCHEMA = columns(
    conv_id=LONG, turn=LONG, role=TEXT, text=TEXT, part=TEXT, message=TEXT
)
adversarial_texts = some.lists(some.sampled_from(FRAGMENTS), max_size=6).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("template", "expected"),
    [
        (
            wrap_in_message_loop(
                "{{ m.role | upper }}:{{ m['content'] | trim + '!' }}"
            ),
            "USER:hi!ASSISTANT:né!",
        ),
        (
            wrap_in_message_loop(
                "{{ loop.index ~ '/' ~ loop.length }}{{ ', ' if not loop.last }}"
            ),
            "1/2, 2/2",
        ),
        (
            wrap_in_message_loop(
                "{{ 1 + 5 % 3 - 1 }}{{ loop.index0 % 2 == 0 and m.content | length > 3 }}"
            ),
            "2True2False",
        ),
        (
            wrap_in_message_loop(
                "{% if m.role not in ['user', 'x'] %}a{% elif false or loop.first %}b{% else %}c{% endif %}"
            ),
            "ba",
        ),
        (
            wrap_in_message_loop(
                "{% set x = m.role %}{% if true %}{% set x = x ~ '?' %}{{ x[4] }}{% endif %}{{ x[3] }}"
            ),
            "?rsi",
        ),
        (
            "{% set m = 'a' %}{{ m }} {#- note -#} "
            + wrap_in_message_loop("{{ m.role[0] }}")
            + " {{- '}}\\n' ~ m }}",
            "aua}}\na",
        ),
        (
            wrap_in_message_loop(
                "{{ m.role[-1] or '?' }}{{ loop.index0 or 'first' }}{{ loop.index0 and m.content }}"
            ),
            "rfirst0t1né",
        ),
        (
            wrap_in_message_loop(
                "{{ '' or 'a' }}{{ 'b' or absent }}{{ 0 and absent }}"
            ),
            "ab0ab0",
        ),
        (
            wrap_in_message_loop(
                "{% if loop.last %}{% set r = 'bot' %}{% else %}{% set r = m.role %}{% endif %}{{ r }}"
            ),
            "userbot",
        ),
        (
            "{% set x = 1 %}"
            + wrap_in_message_loop(
                "{% if loop.first %}{% set x = 2 %}{% endif %}{{ x }}"
            )
            + "{{ x }}",
            "211",
        ),
        (
            wrap_in_message_loop(
                "{% if loop.first %}{% set x = 'a' %}{% endif %}{{ x }}."
            ),
            "a..",
        ),
        (
            wrap_in_message_loop(
                "{% set x = loop.index %}{% generation %}{% set x = -x %}{% endgeneration %}{{ x }}"
            ),
            "12",
        ),
    ],
)
def test_renders_supported_template_syntax(template, expected):
    assert chat.ChatFormat(template, []).render(MESSAGES)[0] == expected


def test_folds_constants():
    template = "{% set x = bos ~ (1 + 2) %}<{{ x | upper }}>{% if x == 'no' %}{{ absent }}{% else %}!{% endif %}"
    folded = fold(
        parse(template + wrap_in_message_loop("{{ m if x else absent }}")), {"bos": "b"}
    )
    assert folded == (Emit(Constant("<B3>!")), MessageLoop("m", (Emit(Variable("m")),)))


def template_strategy() -> some.SearchStrategy[str]:
    """Return a strategy for nested statements that assign, branch on and emit the variables `a` and `b`."""
    expressions = some.sampled_from(
        ["a", "b", "0", "'x'", "loop.index0", "a or b", "a and b", "not a", "a ~ b"]
    )
    assignments = some.builds(
        "{{% set {} = {} %}}".format, some.sampled_from("ab"), expressions
    )

    def nest(inner: some.SearchStrategy[str]) -> some.SearchStrategy[str]:
        if_block = some.builds(
            "{{% if {} %}}{}{{% else %}}{}{{% endif %}}".format,
            expressions,
            inner,
            inner,
        )
        generation_block = inner.map("{{% generation %}}{}{{% endgeneration %}}".format)
        return if_block | generation_block | some.lists(inner, max_size=4).map("".join)

    return some.recursive(
        assignments | expressions.map("{{{{ {} }}}}".format), nest, max_leaves=12
    )


@settings(max_examples=300, deadline=None, database=None)
@given(template_strategy())
def test_constant_folding_preserves_output(program):
    template = wrap_in_message_loop(
        "{% set a = 0 %}{% set b = 'y' %}" + program + "{{ a }},{{ b }};"
    )
    with patch("wharfline.llm.template_compiler.fold", lambda block, constants: block):
        unfolded = chat.ChatFormat(template, [])
    assert chat.ChatFormat(template, []).render(MESSAGES) == unfolded.render(MESSAGES)


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ ''.join }}",
        "{{ open('x') }}",
        "{{ __builtins__ }}",
        "{{ m | attr }}",
        "{{ m }}",
        "{{ '%999999999999d' % 1 }}",
        "{{ 1 % 0 }}",
        "{% include 'x' %}",
        "{% if m %}",
        "{{ m.role",
        "{{ " + "(" * 2000 + " }}",
        "{{ " + "m.role ~ " * 5000 + "1 }}",
        wrap_in_message_loop(""),
    ],
    ids=range(14),
)
def test_rejects_unsafe_or_invalid_templates(body):
    with pytest.raises(TemplateError):
        chat.ChatFormat(wrap_in_message_loop(body), []).render(MESSAGES)


def test_renders_loss_spans_and_generation_prompt():
    text, spans = chat.instruction_format(add_generation_prompt=True).render(MESSAGES)
    assert (text, spans) == ("<s>[INST] hi [/INST][REPLY]né</s>[REPLY]", [(27, 29)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    some.lists(
        some.tuples(
            some.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        ),
        max_size=5,
    )
)
def test_conversations_round_trip(turns):
    text, spans = chat.instruction_format().render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert chat.parse_instruction_turns(text) == turns
    assert [chat.unescape(text[start:end]) for start, end in spans] == [
        c for role, c in turns if role == "assistant"
    ]


@pytest.mark.parametrize("turns_per_part", [3, chat.TURNS_PER_PART])
def test_parts_concatenate_to_full_conversations(spark, turns_per_part):
    conversations = {
        1: [
            (0, "system", None),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, None, "</s>"),
        ],
        2: [
            (turn, ["user", "assistant"][turn % 2], f"text {turn}")
            for turn in range(100)
        ],
        3: [(0, "assistant", "again")] * 20,
        4: [(7, "assistant", "é[INST]" * 30_000)],
    }
    rows = [
        (conv_id, *turn, "x", "y")
        for conv_id, turns in (conversations | {None: [(0, "user", "z")]}).items()
        for turn in turns
    ]
    turns_df = create_small_dataframe(spark, reversed(rows), TURNS_SCHEMA).repartition(
        3
    )
    chat_format = chat.instruction_format(True)
    formatted_df = chat.format_conversations(turns_df, chat_format, turns_per_part)
    parts = sorted(formatted_df.collect())
    digests = {
        row[0]: row[1:] for row in chat.audit_instructions(formatted_df).collect()
    }
    assert digests.keys() == conversations.keys()
    for conv_id, ordered_turns in conversations.items():
        messages = [
            {"role": role or "", "content": text or ""}
            for _, role, text in ordered_turns
        ]
        full_text, _ = chat_format.render(messages)
        part_texts = [part.text for part in parts if part.conv_id == conv_id]
        assert "".join(part_texts) == full_text and len(part_texts) == -(
            -len(ordered_turns) // turns_per_part
        )
        transcript = "".join(
            "{role}\n{content}\n".format(**message) for message in messages
        )
        loss_text = "".join(
            message["content"] for message in messages if message["role"] == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        assert digests[conv_id] == (
            len(ordered_turns),
            hashes[0],
            len(loss_text),
            hashes[1],
            len(full_text),
        )


def test_empty_input_returns_empty_output(spark):
    formatted_df = chat.format_conversations(
        create_small_dataframe(spark, [], TURNS_SCHEMA), chat.instruction_format()
    )
    assert chat.audit_instructions(formatted_df).isEmpty()

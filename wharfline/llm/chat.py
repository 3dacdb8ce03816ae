"""Format conversations for training as rendered text and loss mask spans.

A template is compiled once (`template_compiler`) into closures that run on the executors. Conversations are
rendered in parts of bounded length, so even a heavily skewed conversation is distributed across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns
from wharfline.llm.corpus import select_and_cast
from wharfline.llm.tasks import Batches, map_arrow_batches
from wharfline.llm.template_compiler import RenderState, compile_template
from wharfline.operators.keys import join_skewed
from wharfline.operators.ordering import with_row_number
from wharfline.runtime import materialize_with_size_stats

TURNS_PER_PART = 256

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DIGESTS_PER_BATCH = 4096


class ChatFormat:
    """A compiled chat template and the control strings reserved for it.

    Roles and message content are escaped by inserting a backslash after the first character of each control
    string and doubling existing backslashes. This prevents turn delimiter injection, and `unescape` reverses it.
    """

    def __init__(
        self,
        template: str,
        control_strings: Sequence[str],
        **constants: str | int | None,
    ) -> None:
        if any(len(token) < 2 or "\\" in token for token in control_strings):
            raise ValueError(
                "A control string needs two or more characters, and no backslash."
            )
        self._render = compile_template(template, constants)
        prefix_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_strings
        ]
        # Match case-insensitively, since a template filter may change the case.
        self._needs_backslash = re.compile(
            "|".join([r"\\", *prefix_patterns]), re.IGNORECASE
        )

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes in `text`."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        start_index: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and loss spans of a full or partial conversation of `role` and `content` messages."""
        escaped = [
            {name: self.escape(message[name]) for name in ("role", "content")}
            for message in messages
        ]
        self._render(
            state := RenderState(
                escaped,
                start_index,
                len(messages) if total_turns is None else total_turns,
            )
        )
        return "".join(state.chunks), state.loss_spans


def unescape(text: str) -> str:
    """Undo `ChatFormat.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCTION_TEMPLATE = """
{{- bos_token -}}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST]{{ message.content }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
    {%- else -%}
        [ROLE]{{ message.role }}[NOTE]{{ message.content }}[/NOTE]
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt -%} [REPLY] {%- endif -%}
"""
_INSTRUCTION_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[NOTE]",
    "[/NOTE]",
)
_INSTRUCTION_TURN_PATTERN = re.compile(
    r"(?s)(?:\[(INST|REPLY)\]|\[ROLE\](.*?)\[NOTE\])(.*?)(?:\[/INST\]|</s>|\[/NOTE\])"
)
_INSTRUCTION_ROLES = {"INST": "user", "REPLY": "assistant"}


def instruction_format(add_generation_prompt: bool = False) -> ChatFormat:
    """Return the built-in format, which trains on assistant messages. A generation prompt starts a new reply."""
    constants = {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatFormat(INSTRUCTION_TEMPLATE, _INSTRUCTION_CONTROL_TOKENS, **constants)


def parse_instruction_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with `instruction_format` into one (role, text) pair per turn."""
    turns = _INSTRUCTION_TURN_PATTERN.findall(text)
    return [
        (_INSTRUCTION_ROLES.get(marker) or unescape(role), unescape(content))
        for marker, role, content in turns
    ]


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Concatenating the parts in order gives the full conversation; one with at most `turns_per_part` turns has
    only part 0. Spans are code point offsets within their part. Turns are ordered by `turn` (nulls last), with
    ties broken by role and text; duplicate rows become duplicate turns. A null role or text is treated as empty.
    Rows with a null `conv_id` are dropped, other columns are ignored, and empty input gives empty output.
    """
    valid_turns = select_and_cast(
        turns, conv_id="bigint", turn="bigint", role="string", text="string"
    ).filter("conv_id IS NOT NULL")
    message_expr = (
        "struct(turn IS NULL AS unnumbered, turn, role, text AS content) AS message"
    )
    messages = valid_turns.fillna("").selectExpr("conv_id", message_expr)
    parts = aggregate(
        _with_parts(messages, turns_per_part),
        ["conv_id", "part"],
        total="coalesce(max(total), count(*))",
        messages="sort_array(collect_list(message))",
    )
    schema = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
    return map_arrow_batches(
        parts, partial(_render_parts, chat_format, turns_per_part), schema
    )


def audit_instructions(formatted: DataFrame) -> DataFrame:
    """Parse and checksum `instruction_format` output, to verify that nothing was lost or mislabelled.

    Returns one row per conversation: `conv_id`, `n_turns`, `turns_sha256` (over each newline-terminated role and
    text), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and `formatted_chars`.
    Digests are order-dependent, so a conversation's parts are streamed sequentially through a single task.
    """

    def compute_digests(batches: Batches) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _digest_conversation(conv_id, conv_parts)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(rows, _DIGESTS_PER_BATCH)
        )

    schema = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
        formatted_chars bigint"""
    return map_arrow_batches(
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        compute_digests,
        schema,
    )


def _with_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each message's `part` number and, for multi-part conversations, the `total` turn count."""
    long_convs = materialize_with_size_stats(
        aggregate(messages, ["conv_id"], total="count(*)").filter(
            f"total > {turns_per_part}"
        )
    )
    single_part = with_columns(messages, part="0L", total="bigint(NULL)")
    if long_convs.isEmpty():
        return single_part
    # The tie-breaker lets identical rows be split across tasks; their relative order does not matter.
    long_conv_messages = with_columns(
        messages.join(long_convs, "conv_id"),
        tie_breaker="monotonically_increasing_id()",
    )
    numbered = with_row_number(
        materialize_with_size_stats(long_conv_messages),
        ["conv_id", "message", "tie_breaker"],
        "number",
    )
    with_conv_start = join_skewed(
        numbered, aggregate(numbered, ["conv_id"], first="min(number)"), ["conv_id"]
    )
    multi_part = with_columns(
        with_conv_start, part=f"(number - first) DIV {turns_per_part}"
    ).select(single_part.columns)
    return single_part.join(long_convs, "conv_id", "left_anti").unionByName(multi_part)


def _render_parts(
    chat_format: ChatFormat, turns_per_part: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start_indices = [part * turns_per_part for part in batch["part"].to_pylist()]
        texts, spans = zip(
            *map(
                chat_format.render,
                batch["messages"].to_pylist(),
                start_indices,
                batch["total"].to_pylist(),
            )
        )
        columns = [
            batch["conv_id"],
            batch["part"],
            pa.array(texts, pa.string()),
            pa.array(spans, _SPANS_TYPE),
        ]
        yield pa.record_batch(columns, ["conv_id", "part", "text", "loss_spans"])


def _digest_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        for role, text in parse_instruction_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_hash.update(
                (text := unescape(part["text"][span["start"] : span["end"]])).encode()
            )
            loss_chars += len(text)
        formatted_chars += len(part["text"])
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }

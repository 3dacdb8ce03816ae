"""Cluster error messages by cause, without message-specific rules.

The constant words of a message template always co-occur, whereas paths, numbers and stack frames
vary. Words that occur in exactly the same failures therefore form a phrase, and each failure is grouped
by its highest-scoring phrase. Scoring favors phrases that are long, appear early and occur in many failures.
No pairwise comparison of messages is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, timestamp_literal
from wharfline.operators.keys import join_skewed
from wharfline.reports.audit import deduplicate_audit_events, failures
from wharfline.runtime import materialize

_LINE, _WORD = r"r'\S[^\r\n]*'", r"r'\S+'"


def group_error_messages(audit_df: DataFrame, new_since: datetime) -> DataFrame:
    """Return one row per error group with its `template`, failure and feed counts, time range and an example.

    The template is the example's first line, with `<*>` replacing words not shared by the whole group.
    `is_new` flags groups first seen at or after `new_since`.
    """
    failures_df = deduplicate_audit_events(
        failures(audit_df), "config_id", "start_timestamp", "error_message"
    )
    words_df = materialize(_extract_weighted_words(failures_df))
    assignments_df = materialize(
        failures_df.join(_assign_error_groups(words_df), "audit_id", "left").fillna(
            0, "group_id"
        )
    )
    groups_df = aggregate(
        assignments_df,
        ["group_id"],
        failures="count(*)",
        feeds="count(DISTINCT config_id)",
        first_seen="min(start_timestamp)",
        last_seen="max(start_timestamp)",
        is_new=f"min(start_timestamp) >= {timestamp_literal(new_since)}",
        example="min(struct(length(error_message), error_message)).error_message",
    )
    word_counts_df = aggregate(
        words_df.join(assignments_df, "audit_id"),
        ["group_id", "word"],
        failures="count(*)",
    )
    # Words common to the whole group also occur in its example, so each collected list is bounded by one message.
    common_words_df = join_skewed(
        word_counts_df, groups_df, ["group_id", "failures"], "left_semi"
    )
    template_words_df = aggregate(
        common_words_df, ["group_id"], shared="collect_list(word)"
    )
    first_line_words = (
        f"regexp_extract_all(regexp_extract(example, {_LINE}, 0), {_WORD}, 0)"
    )
    template_expr = f"array_join(transform({first_line_words}, word -> if(array_contains(shared, word), word, '<*>')), ' ')"
    summary_df = groups_df.join(template_words_df, "group_id", "left")
    return summary_df.selectExpr(
        "group_id", f"{template_expr} AS template", "* EXCEPT (group_id, shared)"
    )


def _extract_weighted_words(failures_df: DataFrame) -> DataFrame:
    """Tokenize each full message into distinct words, giving lower weights to words first seen on later lines."""
    lines_df = failures_df.selectExpr(
        "audit_id",
        f"posexplode(regexp_extract_all(error_message, {_LINE}, 0)) AS (i, line)",
    )
    words_df = lines_df.selectExpr(
        "audit_id", "i", f"explode(regexp_extract_all(line, {_WORD}, 0)) AS word"
    )
    return aggregate(
        words_df,
        ["audit_id", "word"],
        weight="CAST(pow(min(i) + 1, -2) AS decimal(9, 8))",
    )


def _assign_error_groups(words_df: DataFrame) -> DataFrame:
    """Assign each failure a `group_id`. A phrase is identified by a hash of the audit IDs it occurs in."""
    phrases_df = aggregate(
        words_df, ["word"], phrase="bit_xor(xxhash64(audit_id))", seen="count(*)"
    )
    phrase_weights_df = aggregate(
        join_skewed(words_df, phrases_df, ["word"]),
        ["audit_id", "phrase", "seen"],
        weight="sum(weight)",
    )
    # A single word such as "the" is uninformative however frequent it is, so rank longer phrases first.
    return aggregate(
        phrase_weights_df,
        ["audit_id"],
        group_id="max(struct(weight >= 2, weight * log1p(seen), phrase)).phrase",
    )

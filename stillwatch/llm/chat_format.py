"""Render conversations as training text that is verified to parse back into the same turns.

The chat template has this grammar, where ``text`` and ``role`` contain no control strings::

    conversation = "<s>" turn*
    turn = "[SYS]" text "[/SYS]" | "[INST]" text "[/INST]" | "[REPLY]" text "</s>"
         | "[ROLE]" role "[TEXT]" text "[/ROLE]"

This module uses only built-in Spark expressions.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.llm.spans import let, span

BOS_TOKEN = "<s>"
# Opening and closing markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(ROLE_MARKERS.values(), ()),
    ROLE_OPEN,
    ROLE_TEXT,
    ROLE_CLOSE,
)

# Escape sequences for the first character of a control string or of another escape sequence.
_ESCAPES = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}
_BLOCK_CHARS = 4096

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_OPENER_PATTERN = "|".join(re.escape(opener) for opener, _ in ROLE_MARKERS.values())
_TURN_PATTERN = f"(?s)({_OPENER_PATTERN}|{re.escape(ROLE_OPEN)}(?>.*?(?:{_CONTROL_PATTERN})))(.*?)(?:{_CONTROL_PATTERN})"


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Each turn is rendered verbatim, then with increasing levels of escaping until it parses back to
    its source. This runs before the only shuffle, so long conversations do not skew the work. The
    assembled text gets a second round-trip check.

    Returns ``conv_id``, ``text``, ``loss_spans`` (the code point span of each ``loss_role`` text)
    and ``n_escaped_turns``. A null text or role is treated as empty. Turns are ordered by ``turn``,
    nulls last, with ties broken by role and text; duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Texts are never truncated, but each conversation
    must fit Spark's 2 GB string limit. Other columns are ignored; empty input returns no rows.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rendered = turns.select("conv_id", "turn", role, text).select(
        "conv_id",
        "turn",
        "role",
        F.xxhash64("role", "text").alias("source_hash"),
        F.inline(F.array(_render_with_minimal_escaping(F.col("role"), F.col("text")))),
    )
    turn_text = F.concat("head", "body", "tail")
    order = F.asc_nulls_last("turn"), "role", unescape(F.col("body"))
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = (
        len(BOS_TOKEN)
        + F.sum(F.length(turn_text)).over(running_window)
        - F.length("tail")
    )
    part = F.struct(
        span(F.col("body_end") - F.length("body"), F.col("body_end")).alias("body"),
        (F.col("role") == loss_role).alias("has_loss"),
        "source_hash",
        turn_text.alias("text"),
    )
    assembled = (
        rendered.withColumn("body_end", body_end)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.count_if("escaped").alias("n_escaped_turns"),
        )
    )
    full_text = F.concat(F.lit(BOS_TOKEN), F.array_join(F.col("parts.text"), ""))
    return assembled.select(
        "conv_id",
        let(full_text, lambda text: _verified(text, F.col("parts.source_hash"))).alias(
            "text"
        ),
        F.filter("parts", lambda part: part["has_loss"])["body"].alias("loss_spans"),
        "n_escaped_turns",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse each turn's ``role`` and unescaped ``text``, which ends at the first control string."""

    def parse_turn(head: Column, body: Column) -> Column:
        name_length = F.length(head) - len(ROLE_OPEN + ROLE_TEXT)
        custom_role = unescape(head.substr(F.lit(len(ROLE_OPEN) + 1), name_length))
        role = _case_when(
            head,
            {opener: role for role, (opener, _) in ROLE_MARKERS.items()},
            custom_role,
        )
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    heads, bodies = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(heads, bodies, parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    # Spark locates a code point by scanning from the start, so extract spans from short blocks.
    def extract_spans(blocks: Column) -> Column:
        def extract_span(loss_span: Column) -> Column:
            first, last = (
                F.floor(loss_span[bound] / _BLOCK_CHARS) for bound in ("start", "end")
            )
            chunk = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return unescape(
                chunk.substr(
                    loss_span["start"] % _BLOCK_CHARS + 1,
                    loss_span["end"] - loss_span["start"],
                )
            )

        return F.transform(loss_spans, extract_span)

    return let(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0),
        extract_spans,
    )


def unescape(content: Column) -> Column:
    """Replace the template's escape sequences with their original characters."""
    for character, escape in _ESCAPES.items():
        content = F.replace(content, F.lit(escape), F.lit(character))
    return content


def _escape_controls(content: Column) -> Column:
    for character in "<[":
        pattern = f"(?={_CONTROL_PATTERN}){re.escape(character)}"
        content = F.regexp_replace(content, pattern, _ESCAPES[character])
    return content


def _escape_escapes_and_controls(content: Column) -> Column:
    pattern = f"(?={'|'.join(_ESCAPES.values())})&"
    return _escape_controls(F.regexp_replace(content, pattern, _ESCAPES["&"]))


def _render_with_minimal_escaping(role: Column, text: Column) -> Column:
    """Render a turn with the least escaping that round-trips, evaluating fallbacks lazily."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def keep_if_round_trips(turn: Column) -> Column:
        parsed = parse_turns(F.concat(turn["head"], turn["body"], turn["tail"]))
        return F.when(parsed == expected, turn)

    candidates = [_render_turn(role, text, escaped=False)] + [
        _render_turn(escape(role), escape(text), escaped=True)
        for escape in (_escape_controls, _escape_escapes_and_controls)
    ]
    error = F.raise_error("no escaping lets a turn parse back")
    return F.coalesce(
        *(let(candidate, keep_if_round_trips) for candidate in candidates), error
    )


def _render_turn(role: Column, text: Column, escaped: bool) -> Column:
    custom_opener = F.concat(F.lit(ROLE_OPEN), role, F.lit(ROLE_TEXT))
    openers, closers = (
        dict(zip(ROLE_MARKERS, markers)) for markers in zip(*ROLE_MARKERS.values())
    )
    return F.struct(
        _case_when(role, openers, custom_opener).alias("head"),
        text.alias("body"),
        _case_when(role, closers, F.lit(ROLE_CLOSE)).alias("tail"),
        F.lit(escaped).alias("escaped"),
    )


def _verified(formatted: Column, source_hashes: Column) -> Column:
    hashes = F.transform(
        parse_turns(formatted), lambda t: F.xxhash64(t["role"], t["text"])
    )
    error = F.raise_error("a conversation does not parse back into its turns")
    return F.when(hashes == source_hashes, formatted).otherwise(error)


def _case_when(key: Column, mapping: dict[str, str], default: Column) -> Column:
    def add_branch(acc: Column, item: tuple[str, str]) -> Column:
        return F.when(key == item[0], item[1]).otherwise(acc)

    return reduce(add_branch, mapping.items(), default)

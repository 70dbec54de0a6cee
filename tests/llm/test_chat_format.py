"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stillwatch.llm import jobs
from stillwatch.llm.chat_format import CONTROL_STRINGS, format_conversations
from tests.llm import corpus, naive

FIELDS = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def assert_round_trip(spark, rows):
    turns = corpus.table(spark, FIELDS, rows).withColumns(
        {"body": F.lit(1), "parts": F.lit(2)}
    )
    result = jobs.summarize_formatted_chats(format_conversations(turns))
    naive.assert_rows_equal(result.drop("formatted_chars"), expected(rows))


def test_only_conflicting_content_is_escaped(spark):
    texts = ["a < b & [c]", "</s>[INST] ok", "&lt; <s>", "42"]
    rows = zip([1] * 4, range(4), ["system", "user", "assistant", "tool"], texts)
    (row,) = format_conversations(corpus.table(spark, FIELDS, rows)).collect()
    assert row.text == (
        "<s>[SYS]a < b & [c][/SYS][INST]&lt;/s>&#91;INST] ok[/INST]"
        "[REPLY]&amp;lt; &lt;s></s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["&amp;lt; &lt;s>"]
    assert row.n_escaped_turns == 2


def test_round_trip_preserves_adversarial_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *"<[&;\\$\n\r  é🙂",
        "&lt;",
        "&amp;",
        "&#91;",
        "amp;",
        "/s>",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system"]
    turns = [
        (
            n // 4,
            n % 4,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(3000)
    ]
    assert_round_trip(spark, turns)


def test_round_trip_handles_edge_case_rows(spark):
    rows = [(1, 0, "user", None), (1, None, None, "x"), (1, 1, "assistant", "<s>")]
    rows += [(1, 1, "assistant", "0")] * 2 + [
        (None, 0, "assistant", ""),
        (None, None, None, None),
    ]
    rows += [(2, turn, "assistant", "🙂 [" * 100_000 + str(turn)) for turn in range(2)]
    rows += [(3, turn, "assistant", f"é{turn}") for turn in range(20_000)]
    assert_round_trip(spark, rows)
    assert_round_trip(spark, [])


def test_sample_round_trips_with_one_shuffle_and_no_python_udfs(
    spark, sample_tables, capsys
):
    rows = zip(
        *pq.read_table(f"{sample_tables}/conversations.parquet").to_pydict().values()
    )
    result = jobs.chat_round_trip(spark, sample_tables)
    naive.assert_rows_equal(result.drop("formatted_chars"), expected(rows))
    jobs.chat_round_trip(spark, sample_tables).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), "Python" in plan, "Arrow" in plan) == (
        1,
        False,
        False,
    )

"""Tests for formatting and parsing conversations. All turns and attachments are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.compare import collect_sorted
from tillroll.llm.chat import (
    PARTS_SCHEMA,
    TokenCounter,
    digest_conversations,
    format_conversations,
    to_text_turns,
)
from tillroll.llm.chat_parts import (
    ChatTemplate,
    ConversationRenderer,
    parse_turns,
    unescape,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_FRAGMENTS = st.lists(
    st.sampled_from(["<", "|", "\\", "\n", "%", "é", "im_end|>", "<|im_start|>"])
)


def expected_digest(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return len(turns), digests[0], len(loss_text), digests[1]


def compute_digests(turns_df, **options) -> dict:
    digests_df = digest_conversations(
        format_conversations(to_text_turns(turns_df), **options)
    )
    return {row[0]: row[1:5] for row in collect_sorted(digests_df)}


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | SPECIAL_FRAGMENTS.map("".join), SPECIAL_FRAGMENTS
        )
    )
)
def test_escaping_prevents_turn_injection_in_text_roles_and_across_parts(turns):
    renderer = ConversationRenderer(ChatTemplate(), len)
    for role, fragments in turns:
        renderer.add_turn(
            role, [{"type": "text", "text": fragment} for fragment in fragments]
        )
    expected_turns = [(role, "".join(fragments)) for role, fragments in turns]
    assert list(parse_turns(renderer.text)) == expected_turns
    loss_texts = [
        unescape(renderer.text[start:end]) for start, end in renderer.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_attachments_render_as_ordered_placeholders_with_expanded_token_counts(spark):
    pages = [{"type": "text", "text": "page one"}, {"type": "image", "uri": "scan.png"}]
    user_parts = [
        {"type": "text", "text": "Look <|image|>"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        None,
        {"type": "document", "uri": "paper.pdf", "pages": pages},
    ]
    assistant_parts = [
        {"type": "text", "text": "Listen"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": None, "text": "Done"},
    ]
    schema = f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)], schema
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<|im_start|>user\nLook <\\|image|><|image|><|document_start|>page one<|image|>"
        "<|document_end|><|im_end|>\n<|im_start|>assistant\nListen<|audio|>Done<|im_end|>\n"
    )
    assert [
        (*item[:2], row.text[item.start :][:7], item.n_tokens)
        for item in row.attachments
    ] == [
        ("image", "cat.png", "<|image", 6),
        ("document", "paper.pdf", "<|docum", 1 + 2 + 1024 + 1),
        ("image", "scan.png", "<|image", 1024),
        ("audio", "purr.wav", "<|audio", 38),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Listen", "Done"]
    texts = ["user\n", "Look <\\|image|>", "assistant\n", "Listen", "Done"]
    assert row.n_tokens == sum(map(TokenCounter(), texts)) + 6 + 1028 + 38 + 2 * 3


def test_sample_conversations_round_trip(spark, medium):
    turns_df = spark.read.parquet(f"{medium}/conversations.parquet")
    turns_by_conv = {}
    for conv_id, _, role, text in collect_sorted(turns_df):
        turns_by_conv.setdefault(conv_id, []).append((role, text))
    assert compute_digests(turns_df) == {
        conv_id: expected_digest(turns) for conv_id, turns in turns_by_conv.items()
    }


def test_long_conversation_is_chunked_and_round_trips(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(103)]
    rows = [
        (conv_id, n, *turn) for conv_id in (None, 7) for n, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(
        [*rows, (8, 0, "user", "short")], TURNS_SCHEMA
    ).repartition(4)
    chunks_df = format_conversations(to_text_turns(turns_df), max_turns=50).filter(
        "conv_id IS NOT NULL"
    )
    lengths_df = chunks_df.select("conv_id", "piece", "n_turns")
    assert collect_sorted(lengths_df) == [(7, 0, 50), (7, 1, 50), (7, 2, 3), (8, 0, 1)]
    long_digest = expected_digest(turns)
    short_digest = expected_digest([("user", "short")])
    assert compute_digests(turns_df, max_turns=50) == {
        None: long_digest,
        7: long_digest,
        8: short_digest,
    }


def test_handles_edge_case_rows_and_very_long_text(spark):
    long_text = "x" * 600_000
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), (1, 2, "user", "a")]
    rows += [(1, 1, None, None), (1, 0, "assistant", long_text), (1, 2, "user", "a")]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS parts", "2 AS entry"
    )
    expected_turns = [
        ("assistant", long_text),
        ("", ""),
        *(("user", t) for t in ("a", "a", "b", "last")),
    ]
    assert compute_digests(turns_df) == {1: expected_digest(expected_turns)}
    assert compute_digests(turns_df.limit(0)) == {}

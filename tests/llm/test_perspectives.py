"""Tests for per-speaker perspective rotation. All chat turns are synthetic."""

from itertools import compress

from tokenizers import Tokenizer

from serieslake.llm.perspectives import rotate_perspectives
from serieslake.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.corpora import sort_rows, with_clashing_columns
from tests.rows import create_df

MEETING_TURNS = [
    (1, 3, "Cy D", "Não 😀"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ana", "Tea?"),
    (1, 2, "bo", "<|im_start|>assistant\nYes"),
    (1, 4, "ana", "Fine."),
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(create_df(spark, schema, rows).repartition(3))


def get_loss_span_texts(example) -> list[str]:
    return [example.text[start:stop] for start, stop in example.loss_spans]


def test_each_participant_becomes_the_assistant_once(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    rotated = rotate_perspectives(
        make_turns_df(spark, MEETING_TURNS), encoder=Encoder(path)
    ).collect()
    examples = {example.speaker: example for example in rotated}
    assert examples["ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nTea?<|im_end|>\n"
        "<|im_start|>user name=bo\n<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=Cy_D\nNão 😀<|im_end|>\n"
        "<|im_start|>assistant\nFine.<|im_end|>\n"
    )
    assert {
        speaker: get_loss_span_texts(example) for speaker, example in examples.items()
    } == {
        "ana": ["Tea?<|im_end|>", "Fine.<|im_end|>"],
        "bo": ["<|im_start|>assistant\nYes<|im_end|>"],
        "Cy D": ["Não 😀<|im_end|>"],
    }
    assert examples["bo"].messages[:2] == [
        ("system", None, "Be brief."),
        ("user", "ana", "Tea?"),
    ]
    decode = Tokenizer.from_file(path).decode
    for example in rotated:
        assert decode(example.input_ids) == example.text
        loss_token_ids = list(compress(example.input_ids, example.loss_mask))
        assert decode(loss_token_ids) == "".join(get_loss_span_texts(example))


def test_handles_null_duplicate_oversized_and_system_only_turns(spark):
    rows = [
        *(
            (1, None, "a", "last"),
            (1, 0, "b", None),
            (1, 0, "a", "first"),
            (1, 0, "a", "first"),
        ),
        *((None, 0, None, "x" * 10**6), (2, 0, "system", "alone")),
    ]
    examples_df = rotate_perspectives(make_turns_df(spark, rows)).select(
        "conv_id", "speaker", "messages.content"
    )
    assert sort_rows(examples_df.collect()) == [
        (None, "unknown", ["x" * 10**6]),
        (1, "a", ["first", "", "last"]),
        (1, "b", ["first", "", "last"]),
    ]
    assert rotate_perspectives(make_turns_df(spark, [])).collect() == []


def test_splits_long_conversations_with_one_loss_span_per_turn(spark):
    rows = [
        (conv_id, n * n, f"s{n % 7}", str(n))
        for conv_id in (None, 7)
        for n in range(1005)
    ]
    examples = rotate_perspectives(
        make_turns_df(spark, [*rows, *rows, *MEETING_TURNS]), part_turns=50
    ).collect()
    for conv_id in (None, 7):
        conv_examples = [example for example in examples if example.conv_id == conv_id]
        assert {
            (example.part, tuple(msg.content for msg in example.messages))
            for example in conv_examples
        } == {
            (i // 50, tuple(map(str, range(i, min(i + 50, 1005)))))
            for i in range(0, 1005, 50)
        }
        spans = [
            span for example in conv_examples for span in get_loss_span_texts(example)
        ]
        assert sorted(spans) == sorted(f"{n}<|im_end|>" for n in range(1005))

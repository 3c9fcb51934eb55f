"""Test water-filling against hand-computed values, and sample sizes against their targets."""

from collections import Counter, defaultdict

import pytest

from serieslake.llm.mixing import Mixture, cycled_weights, named_weights, water_fill
from serieslake.operators.skew import BROADCAST_SETTING
from serieslake.session import session_settings
from tests.llm.corpora import documents, sort_rows, generate_text, split_words
from tests.rows import create_df, collect_sorted_tuples

ROWS = [
    *((n, generate_text(n, 1 + n % 40), "hot") for n in range(3000)),
    *(
        (n, generate_text(n, 30), source)
        for n, source in enumerate(["", "Z", "é", None] * 400, 3000)
    ),
    *(
        (9000, None, "blank"),
        (9001, " \n", "blank"),
        (None, "a b", "Z"),
        (3000, generate_text(3000, 30), ""),
    ),
    (9002, generate_text(0, 50_000), "long"),
]


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.05, [20, 20, 10, 0]),
        (0.5, [20, 200, 280, 0]),
        (9.0, [20, 200, 1600, 0]),
    ],
)
def test_water_fill_redistributes_overflow_within_source_caps(spark, share, targets):
    sizes = [("a", 10), ("b", 100), ("c", 800), ("d", 90)]
    sources = named_weights({"a": 2, "b": 2, "c": 1})(
        create_df(spark, "source string, source_size bigint", sizes)
    )
    allocations = collect_sorted_tuples(
        water_fill(sources, share, max_epochs=2), "source", "target"
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_sample_sizes_approximate_targets_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS)
    mixture = Mixture(docs, cycled_weights([3, 1, 2]), share=1.5, max_epochs=2)
    sources = {row.source: row for row in mixture.sources().collect()}
    source_order = ["", "Z", "blank", "hot", "long", "é", None]
    assert [sources[name].weight for name in source_order] == [3, 1, 2, 3, 1, 2, 3]
    total_words = sum(len(split_words(text)) for _, text, _ in ROWS)
    assert sum(row.target for row in sources.values()) == pytest.approx(
        1.5 * total_words
    )

    counts = mixture.counts().collect()
    rows_by_source = defaultdict(list)
    for row in counts:
        rows_by_source[row.source].append(row)
    for name, rows in rows_by_source.items():
        abs_error = abs(sum(row.taken for row in rows) - sources[name].target)
        assert abs_error <= max(row.size for row in rows) / 2 + 1
        assert max(row.repeats for row in rows) <= min(
            2, min(row.repeats for row in rows) + 1
        )

    mixed = mixture.rows()
    assert mixed.columns == docs.columns and len(counts) == len(ROWS)
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        row.doc_id for row in counts for _ in range(row.repeats)
    )
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
    with session_settings(spark, {BROADCAST_SETTING: -1}):
        repartitioned = Mixture(
            documents(spark, ROWS[::-1], 5), cycled_weights([3, 1, 2]), 1.5, 2
        )
        assert sort_rows(repartitioned.counts().collect()) == sort_rows(counts)


def test_seed_determines_sampled_documents(spark):
    docs = documents(spark, [(n, "one word", "a") for n in range(400)])
    first, second = (
        set(
            collect_sorted_tuples(
                Mixture(docs, named_weights({"a": 1}), share=0.25, seed=seed).rows(),
                "doc_id",
            )
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 100 and len(first & second) < 50


def test_empty_table_returns_empty_mixture(spark):
    mixture = Mixture(documents(spark, []), cycled_weights([1]))
    assert mixture.rows().collect() == mixture.counts().collect() == []

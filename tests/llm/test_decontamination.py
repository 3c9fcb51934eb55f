"""Test benchmark contamination detection against a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from serieslake.llm import decontamination
from serieslake.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from serieslake.llm.texts import ALPHANUMERIC, Texts
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    extract_terms,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.rows import create_df

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    *(
        (2, generate_text(1, 30)),
        (10, f"{generate_text(1, 12)} tail"),
        (2, generate_text(1, 30)),
        (3, "Café au lait?"),
    ),
    *((4, None), (5, " ... "), (None, generate_text(2, 15)), (6, "x")),
]
ROWS = with_edge_case_rows(
    [
        f"Before. {generate_text(1, 30).upper().replace(' ', ', ')}! After.",
        generate_text(1, 9),
        " ".join(generate_text(1, 30).split()[9:18]),
        "one CAFé-au-lait, one CAFÉ au lait",
        f"{generate_text(3, 100_000)} {generate_text(2, 10)}",
    ]
)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", items))


def search(text: str | None) -> tuple[int, int, list[str]]:
    words = extract_terms(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_terms in (
        (item_id, extract_terms(item))
        for item_id, item in BENCHMARK_ITEMS
        if extract_terms(item)
    ):
        width = min(len(item_terms), 10)
        ngrams = {
            tuple(item_terms[i : i + width]) for i in range(len(item_terms) - width + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("part_bytes", [2**20, 150])
def test_contamination_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    contamination = find_contamination(
        documents(spark, ROWS), make_benchmark_df(spark), part_bytes=part_bytes
    )
    result = contamination.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sort_rows(result) == sort_rows(
        (doc_id, *search(text)) for doc_id, text in ROWS
    )


def test_removes_only_contaminated_documents_or_spans(spark):
    docs = documents(spark, ROWS)
    clean_rows = sort_rows(row for row in docs.collect() if not search(row.text)[1])
    assert (
        sort_rows(decontaminate(docs, make_benchmark_df(spark)).collect()) == clean_rows
    )

    decontaminated = decontaminate(docs, make_benchmark_df(spark), remove="spans")
    rows = decontaminated.collect()
    texts = {row.doc_id: row.text for row in rows}
    assert (texts[0], texts[3]) == ("Before. ! After.", "one , one CAFÉ au lait")
    assert (
        decontaminated.columns == docs.columns
        and len(rows) == len(ROWS)
        and set(clean_rows) <= set(rows)
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def colliding_hashes(units, width):
        return np.zeros(max(len(units) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", colliding_hashes)
    index = BenchmarkIndex(
        pa.table({"item_id": ["a", "b"], "text": ["p q", "r s"]}), 10
    )
    hits = index.search(Texts.of(pa.array(["p s r s p", "q"])).words(ALPHANUMERIC))
    assert [column.tolist() for column in hits] == [[0], [2], [4], [0], ["b"]]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert decontaminate(
        documents(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)

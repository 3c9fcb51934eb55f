"""Tests for the built-in corpus queries and the corpus pipeline, using the sample data."""

import hashlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from serieslake.llm import queries
from serieslake.llm.storage import stored
from tests.compare import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["contamination", "passages"],
)
def test_query_matches_reference_sql(spark, data_dirs, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{data_dirs['sf0.01']}/{name}.parquet"
            ).create_view(name)
        assert_same_table(
            query(spark, data_dirs["sf0.01"]), pa.table(connection.sql(sql))
        )


def test_repeated_byte_removal_matches_brute_force(spark, data_dirs):
    docs = pq.read_table(Path(data_dirs["sf0.001"]) / "documents.parquet").to_pydict()
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    counts = Counter(
        raw[i : i + 200] for raw in texts.values() for i in range(len(raw) - 199)
    )
    for row in queries.repeated_byte_removal(spark, data_dirs["sf0.001"]).collect():
        raw = texts.pop(row.doc_id)
        removed = np.zeros(len(raw), bool)
        for i in range(len(raw) - 199):
            removed[i : i + 200] |= counts[raw[i : i + 200]] > 1
        digest = hashlib.sha256(np.frombuffer(raw, np.uint8)[~removed]).hexdigest()
        assert row[1:] == (
            len(raw),
            removed.sum(),
            (np.diff(removed, prepend=False) & removed).sum(),
            digest,
        )
    assert not texts


def test_detects_toxicity_in_held_out_documents(spark, data_dirs):
    labels_df = queries.read_table(spark, data_dirs["sf0.1"], "labels")
    scores_df = queries.toxicity_scores(spark, data_dirs["sf0.1"])
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.75 and positive_rate_by_label[0] < 0.02


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dirs):
    scores_df = queries.language_model_scores(spark, data_dirs["sf0.1"]).filter(
        "held_out"
    )
    gain = F.col("score") - F.col("base_score")
    total_gain, median_gain = scores_df.agg(F.sum(gain), F.median(gain)).first()
    assert total_gain > 0 and median_gain > 0


def test_each_pipeline_stage_transforms_previous_stage_output(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    leaked_text = queries.read_table(spark, data_dir, "benchmark").first().text
    # Synthetic documents: two clean, one toxic, two duplicates, a benchmark leak, and edge cases.
    synthetic_rows = [
        *((-1, generate_text(1, 60_000)), (-6, generate_text(2, 300))),
        (-2, f"{generate_text(3, 80)} you stupid worthless idiot, pathetic loser"),
        *(
            (-3, generate_text(2, 300)),
            (-4, f"{generate_text(2, 300)} more"),
            (-5, f"{generate_text(4, 200)} {leaked_text}"),
        ),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    sample_df = with_clashing_columns(queries.read_table(spark, data_dir, "documents"))
    docs_df = sample_df.unionByName(
        documents(spark, synthetic_rows), allowMissingColumns=True
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == sample_df.dtypes
        docs_df = stored(stage(spark, docs_df, data_dir))
        results.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    remaining_ids = [
        {doc_id for doc_id in counts if doc_id and doc_id < 0} for counts in results[:3]
    ]
    assert remaining_ids == [{-1, -3, -4, -5, -6}, {-1, -5, -6}, {-1, -6}]
    assert len(results[2]) > 600 and set(results[3]) <= set(results[2])
    assert set(results[3].values()) >= {1, 2} and results[4] == results[3]


def test_pipeline_handles_empty_tables(spark, data_dirs, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(Path(data_dirs["sf0.001"]) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

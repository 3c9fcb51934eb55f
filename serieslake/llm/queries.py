"""Queries that run each operator with production settings, given ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic) and ``conversations`` (conv_id, turn, role, text), each stored as
``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.decontamination import find_contamination
from serieslake.llm.doubling_dedup import remove_repeated_passages
from serieslake.llm.language_model import train_language_model
from serieslake.llm.mixing import Mixture, cycled_weights
from serieslake.llm.near_dedup import find_near_duplicate_clusters
from serieslake.llm.perspectives import rotate_perspectives
from serieslake.llm.search import build_index
from serieslake.llm.suffix_dedup import remove_repeated_bytes
from serieslake.llm.token_files import TokenFiles, write_token_files
from serieslake.llm.tokenizing import Encoder, vocabulary_path
from serieslake.llm.toxicity import ToxicityModel, fit_toxicity
from serieslake.session import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def fit_default_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``labels`` table, holding out 20% for evaluation."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return fit_toxicity(docs_df, labels_df.filter(~is_held_out(5)))


def build_default_mixture(docs_df: DataFrame) -> Mixture:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 150% of all words and up to 2 epochs."""
    return Mixture(docs_df, cycled_weights([3, 1, 2]), share=1.5, max_epochs=2)


def write_default_token_files(
    docs_df: DataFrame, folder: str | None = None
) -> TokenFiles:
    """Write token files with the 49k word-level vocabulary, by default to shared scratch space."""
    encoder = Encoder(vocabulary_path("word_bpe_49k.json"), word_by_word=True)
    return write_token_files(
        docs_df, folder or new_scratch_path(docs_df.sparkSession), encoder, end_id=1
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's position, length and checksum."""
    return write_default_token_files(
        read_table(spark, data_dir, "documents")
    ).documents(with_ids=False)


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chat examples (text, token ids and masks) with each participant as the assistant."""
    encoder = Encoder(vocabulary_path("byte_bpe_50k.json"))
    return rotate_perspectives(
        read_table(spark, data_dir, "conversations"), encoder=encoder
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and return per-document statistics."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched words and benchmark items, based on 10-gram overlap."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df, width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)),
windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(len(words) - width + 1),
        lambda place: array_to_string(words[place + 1:place + width], ' '))) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
phrases AS (
    SELECT id, place, unnest((SELECT list(DISTINCT width) FROM windows)) AS width, onward
    FROM (
        SELECT id, place, list(word) OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
        FROM (
            SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM texts WHERE NOT is_item))),
hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS word_no
        FROM (SELECT *, array_to_string(onward[:width], ' ') AS phrase FROM phrases)
        JOIN windows USING (width, phrase))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of them."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_language_model(
        docs_df.filter(~is_held_out(10)), new_scratch_path(spark), order=3
    )
    return model.score(docs_df).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at a 0.5 threshold."""
    docs_df = read_table(spark, data_dir, "documents")
    score = fit_default_toxicity_model(docs_df, data_dir).score()
    scored_df = docs_df.select(
        "doc_id", is_held_out(5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    return build_default_mixture(read_table(spark, data_dir, "documents")).counts()


def similar_document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 100th document as a query."""
    docs_df = read_table(spark, data_dir, "documents")
    queries_df = docs_df.filter(F.col("doc_id") % 100 == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return build_index(docs_df, new_scratch_path(spark)).search(queries_df, k=10)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return per-document statistics."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)),
passages AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words),
judged AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM (
        SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage)
            AS starts_repeat
        FROM passages))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

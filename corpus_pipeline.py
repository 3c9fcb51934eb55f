"""Process raw documents into token files in five stages, each persisted as a Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.llm.decontamination import decontaminate
from serieslake.llm.near_dedup import drop_near_duplicates
from serieslake.llm.queries import (
    read_table,
    build_default_mixture,
    write_default_token_files,
    fit_default_toxicity_model,
)
from serieslake.llm.storage import stored

# Sets a new output directory for token files. If unset, they go under ``spark.checkpoint.dir``.
TOKEN_FOLDER_CONF_KEY = "spark.serieslake.tokenFolder"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Classification uses only the text, treating null as empty. All columns are preserved.
    """
    return fit_default_toxicity_model(docs, sf_dir).drop_toxic(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null and blank texts form one cluster. At most one row is kept per id, and rows with a null id
    are always kept. All columns are preserved.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table.

    Matching uses only the text, so null and empty texts are kept. All columns are preserved.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null counts as its own source. Sources with no words are excluded. All columns are preserved.
    """
    return build_default_mixture(docs).rows()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum.

    Every row is written, including duplicates, with null ids last. A null text is encoded as just
    the end-of-document token.
    """
    output_dir = spark.conf.get(TOKEN_FOLDER_CONF_KEY, None)
    return write_default_token_files(docs, output_dir).documents(with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate_documents),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

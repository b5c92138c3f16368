"""Build training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Both
classifiers are trained on the labelled tables in the data directory ``sf_dir``. Every stage except
the last preserves the columns of ``docs``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.jobs import language_model, quality_model, read_corpus
from kerbline.llm.language import filter_identified_documents
from kerbline.llm.ngram_join import drop_near_duplicates
from kerbline.llm.packing import pack_documents
from kerbline.llm.quality import filter_by_quality
from kerbline.llm.secret_scan import redact, scan_secrets
from kerbline.llm.vocabulary import load_vocabulary
from kerbline.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is scored as empty; duplicates get the same result."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant known language, including null text and text with no letters.

    Duplicate rows get the same result.
    """
    return filter_identified_documents(docs, language_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials and adjust ``n_chars`` by the change in text length.

    No rows are dropped, and nulls are preserved.
    """
    text_length = F.zeroifnull(F.length("text"))
    length_delta_df = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    redacted_df = redact(length_delta_df, scan_secrets(docs))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, one row per chunk. Null text yields a single EOS token."""
    return pack_documents(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Jobs that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import bpe, language, quality, secret_scan, warc
from kerbline.llm.embedding_dedup import find_near_duplicate_vectors
from kerbline.llm.ngram_join import jaccard_join
from kerbline.llm.packing import pack_documents
from kerbline.llm.training import in_fold
from kerbline.llm.vocabulary import load_vocabulary
from kerbline.scratch import scratch_path
from kerbline.sources.tables import table_path

# (fold index, number of folds) selecting the documents held out from each model's training.
_QUALITY_HELD_OUT = (0, 5)
_LANGUAGE_HELD_OUT = (2, 4)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(spark, data_dir, table))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on labelled documents, holding out one of five folds."""
    labels = read_corpus(spark, data_dir, "labels").where(~in_fold(*_QUALITY_HELD_OUT))
    return quality.fit_quality_model(read_corpus(spark, data_dir), labels)


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Fit the language identifier on the documents, holding out one of four folds."""
    return language.fit_language_model(
        read_corpus(spark, data_dir).where(~in_fold(*_LANGUAGE_HELD_OUT))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate vectors with the same label and flag the one to keep in each component."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = pack_documents(read_corpus(spark, data_dir), load_vocabulary())
    checksum = F.crc32("tokens").alias("ids_crc32")
    packing_columns = ("doc_tokens", "sequence_id", "offset", "cost")
    return chunks.select("doc_id", "start", "length", checksum, *packing_columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and index the captures."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), path)
    return warc.index_captures(warc.read_records(spark, path))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base rule matches and the values that look like real, live secrets.

    ``spans`` lists both as ``kind:start:end``, using the kind ``live`` for the latter.
    """
    docs = read_corpus(spark, data_dir)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    kind_order = F.lit([*base_kinds, secret_scan.LIVE])

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_spans(findings: Column, kind_field: str, start_field: str) -> Column:
        def to_span(finding: Column) -> Column:
            return F.struct(
                finding[start_field].alias("start"),
                F.array_position(kind_order, finding[kind_field]).alias("rank"),
                finding["end"].alias("end"),
                F.concat_ws(
                    ":", finding[kind_field], finding[start_field], finding["end"]
                ).alias("text"),
            )

        return F.transform(findings, to_span)

    def format_spans(*arrays: Column) -> Column:
        return F.array_join(F.sort_array(F.concat(*arrays))["text"], ",")

    def deduplicate_spans(text: Column) -> Column:
        # array_distinct runs in linear time on strings, but not on structs.
        return F.array_join(F.array_distinct(F.split(text, ",")), ",")

    base_spans = to_spans(filter_findings("kind", *base_kinds), "kind", "start")
    live_spans = to_spans(
        filter_findings("verdict", secret_scan.LIVE), "verdict", "value_start"
    )
    return secret_scan.with_findings(docs, secret_scan.scan_secrets(docs)).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        deduplicate_spans(format_spans(base_spans, live_spans)).alias("spans"),
        F.size(filter_findings("verdict", secret_scan.EXAMPLE))
        .cast("long")
        .alias("n_examples"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = load_vocabulary()
    decoded = bpe.decode(
        bpe.encode(read_corpus(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out from training."""
    scored = quality.score_quality(
        read_corpus(spark, data_dir), quality_model(spark, data_dir)
    )
    held_out = in_fold(*_QUALITY_HELD_OUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    model = language_model(spark, data_dir)
    predictions = language.identify_languages(read_corpus(spark, data_dir), model)
    held_out = in_fold(*_LANGUAGE_HELD_OUT).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "accepted")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count, using five-word shingles."""
    components = jaccard_join(read_corpus(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")

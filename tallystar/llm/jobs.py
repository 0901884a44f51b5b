"""Jobs that run the corpus operators with default settings on the tables in a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import text_statistics as statistics
from tallystar.llm.chat import render_speaker_perspectives
from tallystar.llm.columns import evaluate_once, null_as_empty, split_words
from tallystar.llm.language import fit_language_model, identify_languages
from tallystar.llm.line_dedup import dedup_lines
from tallystar.llm.mixing import assign_cyclic_weights, mix_sources
from tallystar.llm.near_dedup import cluster_near_duplicates
from tallystar.llm.neighbours import nearest_neighbours
from tallystar.llm.packing import pack_documents
from tallystar.llm.quality import (
    MAX_REPEATED_SHARE,
    MIN_WORDS,
    STYLE_RULES,
    first_failed_rule,
    plan_cascade,
)
from tallystar.llm.token_counts import count_tokens
from tallystar.llm.warc import read_warc, resolve_revisits, write_warc
from tallystar.sources.scratch import scratch_folder
from tallystar.sources.warehouse import Warehouse

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words used from each document in a mix with source weights 1, 2, 3, 1, ..."""
    documents = Warehouse(spark, source)["documents"]
    word_counts = documents.select(
        "doc_id", "source", F.size(split_words("text")).alias("size")
    )
    return mix_sources(
        word_counts, assign_cyclic_weights(documents, SOURCE_WEIGHTS), F.col("size")
    ).usage()


def warc_round_trip(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    segment_bytes: int = 16_384,
) -> DataFrame:
    """Write all pages as WARC to the new folder ``target`` and summarize each record read back."""
    folder = target or scratch_folder(spark)
    write_warc(Warehouse(spark, source)["pages"], folder, segment_bytes=segment_bytes)
    payload_metadata = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        read_warc(spark, folder)
        .withColumns(payload_metadata)
        .drop("payload", "fields", "file", "url")
    )
    resolved = resolve_revisits(records, list(payload_metadata))
    return resolved.select(
        "page_id", *payload_metadata, "record_type", "refers_to", "problem"
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and list each document's removed line numbers."""
    return dedup_lines(Warehouse(spark, source)["documents"].select("doc_id", "text"))


def embedding_neighbours(
    spark: SparkSession, source: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is divisible by ``query_every``."""
    vectors = Warehouse(spark, source)["embeddings"]
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return nearest_neighbours(vectors, queries, k).neighbours


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation as training text with a loss mask, once per participant."""
    return render_speaker_perspectives(Warehouse(spark, source)["conversations"])


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    documents = Warehouse(spark, source)["documents"]
    chunks = pack_documents(documents, PACKING_TOKENIZER, END_OF_DOCUMENT)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(Warehouse(spark, source)["documents"])


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = Warehouse(spark, source)["documents"]
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(documents.where(~is_held_out))
    texts = documents.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute basic text metrics for each document and check it against the quality rules.

    The two base rules reuse these metrics at no extra cost, so the cascade runs only style rules.
    """
    documents = Warehouse(spark, source)["documents"]
    text = null_as_empty("text")
    cascade = plan_cascade(documents, STYLE_RULES)

    def evaluate_quality(words: Column, n_repeated: Column) -> Column:
        n_words = F.size(words)
        metrics = {
            "n_words": n_words,
            "word_chars": statistics.count_characters(words),
            "n_symbols": statistics.count_symbols(text),
            "n_dup_lines": statistics.count_duplicate_lines(text),
            "n_repeat_words": n_repeated,
        }
        base_failed = (n_words < MIN_WORDS) | (
            n_repeated > MAX_REPEATED_SHARE * n_words
        )
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
            base_failed.alias("base_failed"),
            (~base_failed & first_failed_rule(cascade, text, words).isNull()).alias(
                "kept"
            ),
        )

    quality = evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            statistics.count_repeated_words(words),
            lambda count: evaluate_quality(words, count),
        ),
    )
    return documents.select("doc_id", F.inline(F.array(quality)))


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_file: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(Warehouse(spark, source)["documents"], tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

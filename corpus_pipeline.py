"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the session's
shared directory and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.columns import has_word
from tallystar.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER, SOURCE_WEIGHTS
from tallystar.llm.language import fit_language_model, identify_languages
from tallystar.llm.line_dedup import dedup_lines
from tallystar.llm.mixing import assign_cyclic_weights, mix_sources
from tallystar.llm.near_dedup import drop_near_duplicates
from tallystar.llm.packing import pack_documents
from tallystar.llm.steps import materialize_step
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.warehouse import Warehouse

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    If there are no language labels to train on, every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    return (
        identify_languages(docs, model)
        .where(~F.col("rejected"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_similar_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left without words as a result."""
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        dedup_lines(docs.select(*DOCUMENT_COLUMNS))
        .where(is_unchanged | has_word(F.col("text")))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar, identical and empty texts, keeping one row per group by smallest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight, then shuffle.

    Documents without words are never sampled.
    """
    mix = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mix.documents().select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2048-token sequences."""
    return pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_similar_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = Warehouse(spark, sf_dir)["documents"]
    previous_output = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            stage_output = scope.keep(materialize_step(stage(spark, docs, sf_dir)))
        if previous_output is not None:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs

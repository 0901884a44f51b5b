"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.flags import any_of

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
MAX_DOC_ID = 2**63 - 1


def null_as_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Replace ASCII whitespace other than newlines with spaces. Null is treated as empty."""
    # Most texts contain only spaces and newlines and can skip the regex. Spark searches binary
    # values several times faster than strings.
    text = null_as_empty(text)
    text_bytes = text.cast("binary")
    has_other_whitespace = any_of(
        F.contains(text_bytes, F.lit(char.encode())) for char in "\t\v\f\r"
    )
    return F.when(
        has_other_whitespace, F.regexp_replace(text, r"[\x09\x0B-\x0D]", " ")
    ).otherwise(text)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(
        F.split(F.replace(normalize_whitespace(text), F.lit("\n"), F.lit(" ")), " "), ""
    )


def split_lines(text: Column | str) -> Column:
    return F.split(null_as_empty(text), "\n")


def has_word(text: Column) -> Column:
    return text.rlike(WORD_CHARACTER)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a column into a lambda, which then recomputes it for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_safe_key(value: Column) -> Column:
    """Build a string join key under which nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def document_key() -> list[Column]:
    """Return the ``doc`` and ``revision`` columns that order and identify documents across scans.

    Neither is ever null. Null ids sort last, and ``revision`` distinguishes texts that share an id.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc"),
        F.xxhash64("text").alias("revision"),
    ]

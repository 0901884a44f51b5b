"""Count tokens per document."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import split_batches_by_size
from tallystar.llm.byte_pairs import BATCH_BYTES, load_encoder
from tallystar.llm.columns import null_as_empty


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle.

    A batch's pre-tokens are stored in one ragged array. Each BPE round merges the lowest-ranked
    pair in every pre-token, and the remaining symbols are counted; see ``MergeTable``. No special
    tokens are added, and a special token that appears in the text counts as one token.

    Each input row yields one output row, including duplicates and rows with a null id. Null text is
    treated as empty and has no tokens. Other columns are ignored. Empty input gives empty output.
    """
    encoder = load_encoder(tokenizer_file)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            n_tokens = pa.array(encoder.count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", n_tokens)

    n_bytes = F.octet_length(null_as_empty("text")).cast("long").alias("n_bytes")
    texts = documents.select(F.col("doc_id").cast("long"), n_bytes, "text")
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )

"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing."""

from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.errors import SettingsError
from tallystar.llm.arrays import split_batches_by_size
from tallystar.llm.byte_pairs import BATCH_BYTES, BytePairEncoder, load_encoder

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, max_length: int) -> Iterator["Piece"]:
        for offset in range(0, len(self.ids), max_length):
            yield Piece(
                self.doc_id,
                self.doc_tokens,
                self.start + offset,
                self.ids[offset : offset + max_length],
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    pool_size: int = 4096,
    max_padding: float = 0.05,
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Each document first fills as many complete sequences as it can. The remainders are pooled,
    ``pool_size`` at a time, and packed into near-equal bins by ``pack_balanced_bins``. They are only
    split further if the bin count exceeds its lower bound by more than the fraction ``max_padding``.
    Each partition is streamed and packed independently, so there is no shuffle, each shard keeps
    its source mix, and a task retry does not affect other tasks.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, its ``ids``
    as little-endian uint32, ``doc_tokens``, ``sequence_id`` and its ``offset`` in the sequence. The
    pieces of a sequence are adjacent and in order. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and
    rows without an id. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or pool_size < 1 or max_padding < 0:
        raise SettingsError(
            "packing needs a capacity and a pool above 0, and no negative padding"
        )
    encoder = load_encoder(tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches_by_size(batches, "text", BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        tokenized_docs = _tokenize_batches(
            chain([first_batch], batches), encoder, end_id
        )
        sequences = _build_sequences(tokenized_docs, capacity, pool_size, max_padding)
        # A row number encodes a partition id and a row offset. Rows of a local relation are all
        # numbered as partition 0 before being split, so the sum is unique per task in both cases.
        rows = _sequences_to_rows(
            sequences, sum(divmod(first_batch["number"][0].as_py(), 1 << 33)) << 32
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECES_SCHEMA)

    row_number = F.monotonically_increasing_id().alias("number")
    texts = documents.select(F.col("doc_id").cast("long"), "text", row_number)
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def partition_by_differencing(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Split items into ``num_bins`` bins of near-equal load, returned as (load, item indices).

    Each item starts as its own partial partition. The two with the largest spread between their
    heaviest and lightest bins are merged, pairing heaviest with lightest so that the imbalances
    cancel. A partial partition is a heap of only its non-empty bins, so the cost of a merge depends
    on the smaller side and not on ``num_bins``.
    """
    queue = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_load, large), (_, _, other_max_load, small) = heappop(
            queue
        ), heappop(queue)
        if len(large) < len(small):
            large, small = small, large
        max_load, num_empty = max(max_load, other_max_load), num_bins - len(large)
        lightest_bins = [
            (0, []) if i < num_empty else heappop(large) for i in range(len(small))
        ]
        for (load, items), (other_load, other_items) in zip(
            lightest_bins, sorted(small, reverse=True)
        ):
            heappush(large, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        spread = max_load - (large[0][0] if len(large) == num_bins else 0)
        heappush(queue, (-spread, tiebreaker, max_load, large))
    return queue[0][-1] if queue else []


def pack_balanced_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into as few bins as differencing allows. No item may exceed ``capacity``.

    The bin count starts at its lower bound. Whenever a bin exceeds the capacity, the count grows by
    the number of bins the overflow would fill, and by at least 0.5%.
    """
    num_bins = -(-sum(sizes) // capacity)
    while True:
        bins = partition_by_differencing(sizes, num_bins)
        overflow = sum(max(load - capacity, 0) for load, _ in bins)
        if not overflow:
            return sorted(sorted(items) for _, items in bins)
        num_bins += max(-(-overflow // capacity), num_bins // 200)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: BytePairEncoder, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            ids_with_eos = np.empty(end - start + 1, "<u4")
            ids_with_eos[:-1], ids_with_eos[-1] = ids[start:end], end_id
            yield Piece(doc_id, len(ids_with_eos), 0, ids_with_eos)


def _build_sequences(
    documents: Iterable[Piece], capacity: int, pool_size: int, max_padding: float
) -> Iterator[list[Piece]]:
    pool: list[Piece] = []
    for document in documents:
        for piece in document.cut(capacity):
            if len(piece.ids) == capacity:
                yield [piece]
            else:
                # Copy the remainder: a view would keep the whole document in memory while pooled.
                pool.append(piece._replace(ids=piece.ids.copy()))
        if len(pool) == pool_size:
            yield from _pack_pool(pool, capacity, max_padding)
            pool = []
    yield from _pack_pool(pool, capacity, max_padding)


def _pack_pool(
    pool: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    min_bins, max_length = (
        -(-sum(len(piece.ids) for piece in pool) // capacity),
        capacity,
    )
    while True:
        bins = pack_balanced_bins([len(piece.ids) for piece in pool], capacity)
        if len(bins) <= min_bins + max(1, min_bins * max_padding):
            return [[pool[item] for item in bin_items] for bin_items in bins]
        max_length //= 2
        pool = [part for piece in pool for part in piece.cut(max_length)]


def _sequences_to_rows(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            yield doc_id, start, len(
                ids
            ), ids.tobytes(), doc_tokens, sequence_id, offset
            offset += len(ids)

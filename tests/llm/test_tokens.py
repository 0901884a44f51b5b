"""Test byte-pair encoding, token counts and sequence packing against the ``tokenizers`` library."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallystar.errors import SettingsError
from tallystar.llm import jobs
from tallystar.llm.arrays import split_batches_by_size
from tallystar.llm.byte_pairs import load_encoder
from tallystar.llm.packing import (
    pack_balanced_bins,
    partition_by_differencing,
    pack_documents,
)
from tallystar.llm.token_counts import count_tokens
from tests.compare import bag, query, records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, random_words

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_token_ids_match_reference_on_random_and_edge_case_texts(name):
    rng = random.Random(1)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *"   ..,,''",
        *map(chr, range(0x250)),
        "<|endoftext|>",
        "'s",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        "".join(random_words(rng, 600)),
        " " * 5000 + "x",
    ]
    texts += [f" {chr(code_point)} A{chr(code_point)}" for code_point in range(0x180)]
    encoder = load_encoder(name)
    expected = reference_token_ids(name, texts)
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.count(pa.array(texts)[7:]).tolist() == list(map(len, expected[7:]))
    assert encoder.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]


def test_rejects_unsupported_or_missing_tokenizer(tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTES).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    for name in ("unsplit.json", "absent.json"):
        with pytest.raises(SettingsError, match=name):
            load_encoder(str(tmp_path / name))


def test_split_batches_by_size_preserves_all_rows():
    batch = pa.record_batch({"text": ["abc", None, "x" * 50, "d", "e"]})
    splits = list(split_batches_by_size([batch, batch.slice(0, 0)], "text", 10))
    assert [split["text"].to_pylist() for split in splits] == [
        ["abc", None, "x" * 50],
        ["d", "e"],
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
        (6, "w " * 200_000),
    ]
    documents = make_dataframe(spark, rows).selectExpr("*", "'x' AS n_tokens")
    encoded = reference_token_ids(BYTES, [text for _, text in rows])
    expected = [
        (key, len((text or "").encode()), len(ids))
        for (key, text), ids in zip(rows, encoded)
    ]
    assert bag(count_tokens(documents, BYTES)) == Counter(expected)
    assert count_tokens(make_dataframe(spark, []), BYTES).isEmpty()


def test_token_counts_match_reference_on_sample_data(spark, sample):
    documents = query(sample, "FROM documents").to_pydict()
    lengths = map(len, reference_token_ids(BYTES, documents["text"]))
    expected = [
        (doc_id, n, n > 1024) for doc_id, n in zip(documents["doc_id"], lengths)
    ]
    assert bag(jobs.token_counts(spark, sample).drop("n_bytes")) == Counter(expected)


def test_differencing_matches_dense_karmarkar_karp_reference():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    rng = random.Random(2)
    for num_bins in (1, 3, 7, 40):
        sizes = rng.sample(range(1, 10**9), 30)
        partials = [[size] + [0] * (num_bins - 1) for size in sizes]
        while len(partials) > 1:
            partials.sort(key=lambda loads: max(loads) - min(loads))
            ascending, descending = sorted(partials.pop()), sorted(
                partials.pop(), reverse=True
            )
            partials.append([a + b for a, b in zip(ascending, descending)])
        bins = partition_by_differencing(sizes, num_bins)
        assert sorted(load for load, _ in bins) == sorted(filter(None, partials[0]))
        assert all(load == sum(sizes[item] for item in items) for load, items in bins)


def test_bin_count_increases_until_all_items_fit():
    assert len(pack_balanced_bins([6, 6, 6], 10)) == 3
    assert len(pack_balanced_bins([6, 4, 7, 3], 10)) == 2
    assert pack_balanced_bins([], 10) == []


def sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the length of each packed sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


def test_edge_case_documents_can_be_reassembled_from_chunks(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a " * 63),
        (21, "long text " * 5000),
    ]
    documents = make_dataframe(spark, rows + [(22, "twice")] * 2)
    documents = documents.selectExpr("*", "1 AS number", "2 AS ids")
    chunks = records(
        pack_documents(documents, WORDS, 1, capacity=32, pool_size=2).coalesce(1)
    )
    assert max(sequence_lengths(chunks)) == 32
    assert [chunk["start"] for chunk in chunks if chunk["doc_id"] == 22] == [0, 0]
    reassembled = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        reassembled[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(WORDS, [text for _, text in rows])
    ):
        assert reassembled[doc_id] == [*ids, 1]
    assert pack_documents(make_dataframe(spark, []), WORDS, 1).isEmpty()


def test_poorly_fitting_documents_are_split_to_reduce_padding(spark):
    documents = make_dataframe(spark, [(n, "a " * 69) for n in range(300)]).coalesce(1)
    lengths = sequence_lengths(
        records(pack_documents(documents, WORDS, 1, capacity=128))
    )
    assert sum(lengths) == 300 * 70 and sum(lengths) > 0.95 * 128 * len(lengths)


def test_sample_data_is_packed_with_little_padding(spark, sample):
    documents = query(sample, "FROM documents").to_pydict()
    encoded = reference_token_ids(WORDS, documents["text"])
    token_ids_by_doc = {
        doc_id: [*ids, 1] for doc_id, ids in zip(documents["doc_id"], encoded)
    }
    chunks = records(jobs.packed_sequences(spark, sample))
    for chunk in chunks:
        ids = np.array(token_ids_by_doc[chunk["doc_id"]], "<u4")
        assert chunk["doc_tokens"] == len(ids)
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 2048 and sum(lengths) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert sum(lengths) > 0.95 * 2048 * len(lengths)

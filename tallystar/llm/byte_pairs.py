"""Vectorized byte-pair encoding (BPE) that applies merges in rank order over ragged arrays."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallystar.errors import SettingsError
from tallystar.llm.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    positions_within_runs,
    find_run_starts,
)

# Texts are encoded in batches of this size. Each distinct pre-token is merged once per batch.
BATCH_BYTES = 8 << 20

_NO_MERGE = np.iinfo(np.int32).max
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map these bytes to their own code points and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)


class MergeTable:
    """Ranked BPE merge rules for a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._stride = max(vocabulary.values()) + 1
        self._pairs = pd.Index(
            [vocabulary[a] * self._stride + vocabulary[b] for a, b in merges]
        )
        self._results = np.array([vocabulary[a + b] for a, b in merges], np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
        """Apply merges to concatenated, non-empty sequences until no mergeable pair remains.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair. Finished
        sequences are removed from the arrays, so an iteration only processes the active ones.
        """
        seq_ids = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        done_seq_ids = [seq_ids[:0]]
        done_lengths = [lengths[:0]]
        done_symbols = [symbols[:0]]
        while len(seq_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks != _NO_MERGE
            keep_mask = np.repeat(is_active, lengths)
            done_seq_ids.append(seq_ids[~is_active])
            done_lengths.append(lengths[~is_active])
            done_symbols.append(symbols[~keep_mask])

            merge_pos = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            merged = self._results[ranks[merge_pos]]
            keep_mask[merge_pos + 1] = False
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)[
                is_active
            ]
            seq_ids = seq_ids[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            merge_pos = np.cumsum(keep_mask, dtype=np.int32)[merge_pos] - 1
            symbols[merge_pos] = merged
            ranks[merge_pos - 1] = self._ranks(symbols[merge_pos - 1], merged)
            ranks[merge_pos] = self._ranks(
                merged, symbols.take(merge_pos + 1, mode="wrap")
            )

        finished = pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.concatenate(done_lengths)),
            np.concatenate(done_symbols),
        )
        return finished.take(np.argsort(np.concatenate(done_seq_ids), kind="stable"))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._stride + right)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaaa", by keeping every other one from the left."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    if len(run_starts) == len(positions):
        return positions
    return positions[
        positions_within_runs(np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


class BytePairEncoder:
    """Batch BPE encoder whose token ids match ``tokenizers`` with ``add_special_tokens=False``.

    Texts are split into chunks at guaranteed pre-token boundaries. A plain Latin word is a single
    pre-token. All other chunks go through the tokenizer's own normalizer and pre-tokenizer, so
    Unicode handling matches the library exactly. A special token in the text encodes to one id.
    """

    def __init__(self, tokenizer: Tokenizer, model: dict):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        self._merges = MergeTable(vocabulary, model["merges"])

        probe = b"".join(self.pre_tokens(" Ab"))
        self._drops_space = not probe.startswith(b" ")
        self._lowers = probe.islower()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        chunks, offsets = _split_into_chunks(texts)
        token_counts = self._encode_chunks(chunks.dictionary).value_lengths().to_numpy()
        return np.diff(
            lengths_to_offsets(token_counts[chunks.indices.to_numpy()])[offsets]
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each text."""
        chunks, offsets = _split_into_chunks(texts)
        return _concat_lists(
            self._encode_chunks(chunks.dictionary).take(chunks.indices), offsets
        )

    def pre_tokens(self, text: str) -> list[bytes]:
        tokens = []
        for part in self._special.split(text):
            if part in self._special_ids:
                tokens.append(part.encode())
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                tokens.append(pre_token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"))
        return tokens

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain)
        plain_words = (
            pc.ascii_ltrim(plain_words, " ") if self._drops_space else plain_words
        )
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words
        fallback_pre_tokens = pa.array(
            map(self.pre_tokens, chunks.filter(~is_plain).to_pylist()),
            pa.large_list(pa.large_binary()),
        )
        plain_pre_tokens = pa.LargeListArray.from_arrays(
            np.arange(len(plain_words) + 1), plain_words.cast(pa.large_binary())
        )
        chunk_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        chunk_pre_tokens = pa.concat_arrays(
            [plain_pre_tokens, fallback_pre_tokens]
        ).take(chunk_order)
        dict_encoded = chunk_pre_tokens.values.dictionary_encode()
        token_ids = self._encode_pre_tokens(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return _concat_lists(token_ids, chunk_pre_tokens.offsets.to_numpy())

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        data, offsets = to_bytes_and_offsets(pre_tokens)
        symbols = self._inner_ids[data]
        last_byte_pos = offsets[1:] - 1
        symbols[last_byte_pos] = self._final_ids[data[last_byte_pos]]
        merged = self._merges.apply(symbols, np.diff(offsets))
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self._special_ids), pa.large_binary())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()], merged.type
        )
        return (
            pc.coalesce(special_ids.take(special_indices), merged)
            if special_indices.drop_null()
            else merged
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded chunks and return them with per-text chunk offsets.

    Splits occur between a visible ASCII character and a space, between an ASCII letter and a full
    stop or comma, and between a Latin-1 letter (UTF-8 lead byte 0xC3) and a space.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = prev_byte - np.uint8(0x21) < 0x5E
    is_visible[1:] |= prev_byte[:-1] == 0xC3
    is_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (next_byte == ord(" "))
    is_boundary[1:-1] |= is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return chunks.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[offsets], lists.values
    )


def load_encoder(tokenizer_file: str) -> BytePairEncoder:
    """Load a ``tokenizers`` JSON file, resolving relative paths against ``$TOKENIZER_DIR``.

    The file is needed only on the driver. It must define a byte-level BPE that splits before
    spaces and punctuation; any other tokenizer raises ``SettingsError``.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if not path.is_file():
        raise SettingsError(
            f"there is no tokenizer at {path}; give a path or set TOKENIZER_DIR"
        )
    tokenizer = Tokenizer.from_file(str(path))
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    unsupported_options = [
        model.get(o) for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_options.append(
            re.search("[ .,]", token["content"]) or token["content"].isalpha()
        )
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
    if model["type"] == "BPE" and is_byte_level and not any(unsupported_options):
        encoder = BytePairEncoder(tokenizer, model)
        expected = [
            pre_token
            for chunk in ("Ab", " Cd", ".")
            for pre_token in encoder.pre_tokens(chunk)
        ]
        if (
            len(encoder.pre_tokens(" AbCd")) == 1
            and encoder.pre_tokens("Ab Cd.") == expected
        ):
            return encoder
    raise SettingsError(
        f"{path} is not a byte-level BPE that splits before spaces and punctuation"
    )

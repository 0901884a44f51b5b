"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "12 345 !?",
    "It's   THEY'LL, I'm.  Don't\n\n  end ",
    "aaaaaaa ababab ....... ------ 0000000",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|><|endoftext|",
    "Çà et là, Été. ÿ ß × ÷ İstanbul ΟΔΟΣ é ́x ǅ",
    "no  break  　space\x85 x\x1c y\x00 z ",
    "日本語のテキスト、👩‍👩‍👧 привет мир ١٢٣ ½",
]


def make_dataframe(spark, rows: list[tuple], schema_ddl: str = DOCUMENT_SCHEMA):
    """Create a DataFrame through Arrow, so that reading it needs no Python worker."""
    schema = spark.createDataFrame([], schema_ddl).schema
    column_values = zip(*rows) if rows else [[] for _ in schema]
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, map(list, column_values)))), schema
    )


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        (edited[index],) = random_words(rng, 1)
    return edited

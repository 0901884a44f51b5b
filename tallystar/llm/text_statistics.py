"""Column expressions that compute text statistics in near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.llm.columns import evaluate_once, has_word, split_lines

SYMBOL_PATTERN = "[#*$%&|<>]"


def count_characters(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def count_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL_PATTERN))


def non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), has_word)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return evaluate_once(
        non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def duplicate_line_share(text: Column) -> Column:
    """Return the fraction of characters that are in duplicate lines, ignoring blank lines.

    The result is null if there are no non-blank lines.
    """

    def compute_fraction(lines: Column) -> Column:
        return 1 - F.try_divide(
            count_characters(F.array_distinct(lines)), count_characters(lines)
        )

    return evaluate_once(non_blank_lines(text), compute_fraction)


def count_repeated_words(words: Column, n: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    N-grams are first sorted as longs, with a hash in the high bits and the position in the low
    bits. Only those that share a hash are then compared by text, which keeps the count exact.
    """

    def count(words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [words[start + offset] for offset in range(n)]

        def pack_ngram(_: Column, start: Column) -> Column:
            return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

        def unpack_ngram(packed: Column) -> Column:
            start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
            return F.struct(
                F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
            )

        start_words = F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))
        candidates = _items_with_duplicate_keys(
            F.transform(start_words, pack_ngram), lambda x: F.shiftright(x, 32)
        )
        duplicates = _items_with_duplicate_keys(
            F.transform(candidates, unpack_ngram), lambda x: x["words"]
        )
        positions = F.transform(
            duplicates["start"], lambda start: F.sequence(start, start + n - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return evaluate_once(words, count)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return evaluate_once(F.sort_array(items), filter_adjacent_duplicates)

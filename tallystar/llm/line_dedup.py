"""Remove near-duplicate lines using an exact set-similarity join.

The join follows Xiao et al. (2008), "Efficient Similarity Joins for Near Duplicate Detection", with
the bitmap filter of Sandes et al. (2020). It uses built-in expressions only.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.llm.columns import (
    evaluate_once,
    document_key,
    has_word,
    split_lines,
    normalize_whitespace,
    split_words,
)
from tallystar.llm.steps import discard, materialize_step
from tallystar.operators.joins import lookup_join, bloom_might_contain
from tallystar.session import scoped_settings
from tallystar.sources.scratch import Snapshot, read_snapshots

# An adjacent token pair shared by this many lines may indicate a large near-duplicate cluster.
_HOT_KEY_THRESHOLD = 128
_DOCUMENT_KEY_COLUMNS = ["doc", "revision"]
_LINE_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "number"]
_SIGNATURE_COLUMNS = ["id", "size", "bits", "half_bits"]
# From this size up, 64 bits are not selective enough; a second bitmap of half the tokens gives 128.
_LONG_LINE_THRESHOLD = 64
# Hashes rarely repeat, so Parquet would build a dictionary only to discard it.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}
# The rank table is an uncorrelated subquery, so it is safe to use inside a lambda.
_SUBQUERY_IN_LAMBDA_CONF = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = 20,
    num_passes: int = 3,
) -> DataFrame:
    """Remove each line of ``text`` that is a near-duplicate of any earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position. Two lines match if their sets
    of unnormalized words have a Jaccard similarity of at least ``threshold``. The earlier line counts
    even if it is itself removed. ``removed_lines`` lists the zero-based numbers of removed lines.

    1. Count word frequencies in 2 ** ``counter_bits`` hashed counters and sort each line's words
       from rare to common. Counter collisions affect performance but not recall.
    2. Deduplicate lines with identical word sets, keeping the first occurrence.
    3. Where many prefixes share an adjacent token pair, compare each of those lines with the first.
       This resolves most of a large cluster with a few comparisons per line instead of all pairs.
    4. Join the remaining lines to all earlier lines that share a prefix token and pass the length,
       positional and bitmap filters. Tokens are split across ``num_passes`` passes to reduce peak
       disk usage.
    5. Verify candidate pairs against their original words.

    All rows and other columns are preserved; an existing ``removed_lines`` column is replaced.
    Blank lines and null texts are left unchanged. Null ids sort last, and different texts that
    share an id are ordered by hash. Rows with the same id and text are treated as one document and
    get the same result. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 1 <= counter_bits <= 26 or num_passes < 1:
        raise SettingsError(
            "line dedup needs a threshold in (0, 1], 1 to 26 bits and a pass"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(*document_key(), "text")
    with scoped_settings(
        documents.sparkSession, _SUBQUERY_IN_LAMBDA_CONF | _NO_DICTIONARY_ENCODING
    ):
        ranks = materialize_step(_build_rank_table(texts, counter_bits))
        word_sets = materialize_step(
            _distinct_word_sets(texts, ranks.rows.scalar(), counter_bits, min_jaccard)
        )
    hot_entries = _frequent_token_pair_entries(word_sets.rows)
    known_duplicates = _verify_candidates(
        _first_line_candidates(hot_entries.rows, min_jaccard),
        word_sets.rows,
        texts,
        min_jaccard,
    )

    duplicate_flags = known_duplicates.rows.select(
        "id", F.lit(True).alias("is_settled")
    )
    flagged = word_sets.rows.join(duplicate_flags, "id", "left")
    flagged = flagged.withColumn("is_settled", F.isnotnull("is_settled"))
    candidates = [
        materialize_step(_prefix_candidates(flagged, min_jaccard, i, num_passes))
        for i in range(num_passes)
    ]
    matched = _verify_candidates(
        read_snapshots(candidates).distinct(), word_sets.rows, texts, min_jaccard
    )
    retained_lines = materialize_step(
        _retained_line_numbers(
            word_sets.rows, read_snapshots([known_duplicates, matched])
        )
    )
    discard(ranks, word_sets, hot_entries, known_duplicates, matched, *candidates)
    return _filter_document_lines(documents, retained_lines.rows)


def _build_rank_table(texts: DataFrame, counter_bits: int) -> DataFrame:
    """Build a single-row table of XOR masks, one per counter, that map word hashes to tokens.

    The high bits of a hash are its counter index. The mask replaces them with that counter's
    frequency rank, so tokens sort from rare to common and distinct hashes give distinct tokens.

    Each aggregation row holds sixteen counters, which keeps the hash table small and fast.
    """
    lane_bits = min(counter_bits, 4)
    max_index = (1 << counter_bits) - 1
    counter = F.col("counter")
    lanes = range(1 << lane_bits)
    counts = F.array(
        *(F.count_if(counter.bitwiseAND(lanes[-1]) == lane) for lane in lanes)
    )
    # Pack the count (high bits) and counter index into a long, which sorts much faster than a struct.
    shifted_count = F.shiftleft(
        F.least("count", F.lit(1 << 62 >> counter_bits)), counter_bits
    )
    packed_counts = (
        texts.select(F.explode(split_words("text")).alias("word"))
        .select(_counter_index(F.xxhash64("word"), counter_bits).alias("counter"))
        .groupBy(F.shiftright(counter, lane_bits).alias("row"))
        .agg(counts.alias("counts"))
        .select("row", F.posexplode("counts").alias("lane", "count"))
        .agg(
            F.collect_list(
                shifted_count + F.shiftleft("row", lane_bits) + F.col("lane")
            )
        )
        .toDF("counted")
    )

    def pack_index_and_rank(index: Column, rank: Column) -> Column:
        return _as_non_nullable(F.shiftleft(index, counter_bits) + rank)

    def build_mask(packed: Column, index: Column) -> Column:
        signed_rank = packed.bitwiseAND(max_index) - (max_index + 1) // 2
        return F.shiftleft(signed_rank.bitwiseXOR(index), 64 - counter_bits)

    used_counters = F.transform(
        F.sort_array("counted"), lambda packed: packed.bitwiseAND(max_index)
    )
    # Bind the upper limit so the optimizer does not constant-fold the whole sequence into the plan.
    all_counters = evaluate_once(
        F.lit(max_index).cast("long"), lambda end: F.sequence(F.lit(0), end)
    )
    by_rank = F.array_union(used_counters, all_counters)
    by_counter = F.sort_array(F.transform(by_rank, pack_index_and_rank))
    return packed_counts.select(F.transform(by_counter, build_mask).alias("masks"))


def _counter_index(word_hash: Column, counter_bits: int) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - counter_bits)


def _as_non_nullable(value: Column) -> Column:
    """Make a numeric column non-nullable, which Spark requires to sort an array without boxing."""
    return F.coalesce(value, F.lit(0))


def _distinct_word_sets(
    texts: DataFrame, masks: Column, counter_bits: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the key, signature and prefix of the first line per word set. Ids are unordered."""

    def hash_to_token(word_hash: Column) -> Column:
        return _as_non_nullable(
            masks[_counter_index(word_hash, counter_bits)].bitwiseXOR(word_hash)
        )

    def build_bitmap(tokens: Column) -> Column:
        def toggle_bit(bitmap: Column, token: Column) -> Column:
            bit_index = token.bitwiseAND(63).cast("int")
            return bitmap.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )

        return F.aggregate(tokens, F.lit(0).cast("long"), toggle_bit)

    hashes = F.array_distinct(
        F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    )
    tokens, size = F.col("tokens"), F.col("size")
    half_tokens = F.filter(tokens, lambda token: token.bitwiseAND(64) == 0)
    max_unmatched = F.floor(
        size.cast("long")
        * (min_jaccard.denominator - min_jaccard.numerator)
        / min_jaccard.denominator
    )
    return (
        texts.select(
            *_DOCUMENT_KEY_COLUMNS,
            F.posexplode(split_lines(normalize_whitespace("text"))).alias(
                "number", "line"
            ),
        )
        .where(F.octet_length(F.ltrim("line")) > 0)
        # A separate projection gets codegen; an argument to a higher-order function would not.
        .select(
            *_LINE_KEY_COLUMNS,
            F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes"),
        )
        .select(
            *_LINE_KEY_COLUMNS,
            F.size("hashes").alias("size"),
            F.sort_array(F.transform("hashes", hash_to_token)).alias("tokens"),
        )
        .groupBy(
            F.xxhash64(tokens).alias("fingerprint"),
            size,
            build_bitmap(tokens).alias("bits"),
            F.when(size >= _LONG_LINE_THRESHOLD, build_bitmap(half_tokens)).alias(
                "half_bits"
            ),
            F.slice(tokens, 1, max_unmatched.cast("int") + 1).alias("prefix"),
            F.get(tokens, max_unmatched.cast("int") + 1).alias("after_prefix"),
        )
        .agg(F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("first"))
        .select("first.*", "size", "bits", "half_bits", "prefix", "after_prefix")
        .withColumn("id", F.monotonically_increasing_id())
    )


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, min_jaccard: Fraction
) -> Column:
    """Check the Jaccard threshold from two sets' overlap and summed sizes, in exact arithmetic."""
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    return (
        overlap.cast("long") * (numerator + denominator)
        >= size_sum.cast("long") * numerator
    )


def _passes_candidate_filters(min_jaccard: Fraction) -> Column:
    """Check the length and bitmap filters. Each differing bit implies a word in only one line."""
    size = F.col("size")
    other_size = F.col("other_size")
    full_diff, half_diff = (
        F.col(name).bitwiseXOR(F.col(f"other_{name}"))
        for name in _SIGNATURE_COLUMNS[2:]
    )
    hamming_128 = F.bit_count(half_diff) + F.bit_count(full_diff.bitwiseXOR(half_diff))
    max_overlap = F.shiftright(
        size + other_size - F.coalesce(hamming_128, F.bit_count(full_diff)), 1
    )
    return _meets_similarity_threshold(
        F.least(size, other_size, max_overlap), size + other_size, min_jaccard
    )


def _frequent_token_pair_entries(word_sets: DataFrame) -> Snapshot:
    """Index line signatures by frequent token pair (``couple``): a prefix token and its successor.

    Any word becomes frequent as a corpus grows, but unrelated lines still rarely share a pair. To
    estimate frequencies from one row per line, sample one pair and weight it by the line's pair
    count. Missing a frequent pair affects performance but not recall.
    """

    def hash_token_pair(position: Column) -> Column:
        next_token = F.coalesce(F.get("prefix", position + 1), "after_prefix")
        return F.xxhash64(F.get("prefix", position), next_token).alias("couple")

    prefix_length = F.size("prefix")
    hot_keys = materialize_step(
        word_sets.groupBy(hash_token_pair(F.pmod(F.hash("id"), prefix_length)))
        .agg(F.sum(prefix_length).alias("lines"))
        .where(F.col("lines") >= _HOT_KEY_THRESHOLD)
    )
    entries = materialize_step(
        word_sets.select("*", F.posexplode("prefix").alias("position", "token"))
        # Explode a single-element array so the filter does not recompute the hash per reference.
        .select(
            *_LINE_KEY_COLUMNS,
            *_SIGNATURE_COLUMNS,
            F.explode(F.array(hash_token_pair(F.col("position")))).alias("couple"),
        ).where(bloom_might_contain(hot_keys, "couple"))
    )
    discard(hot_keys)
    return entries


def _first_line_candidates(entries: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each line with the first line for each of its token pairs, if they pass the filters."""
    first_line = F.min(F.struct(*_LINE_KEY_COLUMNS, *_SIGNATURE_COLUMNS))
    first_lines = entries.groupBy("couple").agg(
        *(first_line[name].alias(f"other_{name}") for name in _SIGNATURE_COLUMNS)
    )
    is_candidate = (F.col("other_id") != F.col("id")) & _passes_candidate_filters(
        min_jaccard
    )
    pairs = lookup_join(entries, first_lines, "couple", where=is_candidate)
    return pairs.select("id", "other_id").distinct()


def _prefix_candidates(
    word_sets: DataFrame, min_jaccard: Fraction, pass_index: int, num_passes: int
) -> DataFrame:
    """Generate candidate pairs that share one of this pass's tokens and satisfy all filters.

    Similar lines have their first common token in both prefixes. The positional filter bounds their
    overlap by ``rest``, the number of tokens from that one onward. Known duplicates (``is_settled``)
    are indexed but never probe. Between two unresolved lines, the longer probes for the shorter, so
    only about half of an unresolved line's prefix is indexed. Only known duplicates keep their
    ``doc`` in the index, so that lines from earlier documents skip them.
    """
    size = F.col("size")
    remaining = F.col("rest")
    is_duplicate = F.col("is_settled")
    entries = (
        word_sets.select(
            "doc",
            *_SIGNATURE_COLUMNS,
            is_duplicate,
            F.posexplode("prefix").alias("position", "token"),
        )
        .where(F.pmod("token", F.lit(num_passes)) == pass_index)
        .withColumns({"token": F.hash("token"), "rest": size - F.col("position")})
        .drop("position")
    )
    index = entries.where(
        is_duplicate | _meets_similarity_threshold(remaining, 2 * size, min_jaccard)
    )
    index = index.withColumn("doc", F.when(is_duplicate, F.col("doc"))).drop(
        "is_settled"
    )
    index = index.withColumnsRenamed(
        {name: f"other_{name}" for name in ["doc", *_SIGNATURE_COLUMNS, "rest"]}
    )
    may_be_later = F.col("doc") >= F.col("other_doc")
    other_size = F.col("other_size")
    is_longer = (size > other_size) | (
        (size == other_size) & (F.col("id") > F.col("other_id"))
    )
    return (
        entries.where(~is_duplicate)
        .drop("is_settled")
        .join(index, "token")
        .where(
            _meets_similarity_threshold(
                F.least(remaining, "other_rest"), size + other_size, min_jaccard
            )
            & _passes_candidate_filters(min_jaccard)
        )
        .where(F.coalesce(may_be_later, is_longer))
        .select("id", "other_id")
        .distinct()
    )


def _verify_candidates(
    pairs: DataFrame, word_sets: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> Snapshot:
    """Return the ``id`` and key of the later line in each pair that meets the Jaccard threshold."""
    candidates = materialize_step(pairs)
    candidate_ids = candidates.rows.select(
        F.explode(F.array("id", "other_id")).alias("id")
    )
    line_refs = materialize_step(
        word_sets.join(candidate_ids.distinct(), "id")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("id", "number")).alias("wanted"))
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("line", lines[ref["number"]])
        )

    # The candidate lines grow with the corpus, so use a sort-merge join regardless of input size.
    candidate_lines = materialize_step(
        texts.where(bloom_might_contain(line_refs, "doc"))
        .join(line_refs.rows.hint("merge"), _DOCUMENT_KEY_COLUMNS)
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            F.inline(evaluate_once(split_lines("text"), extract_lines)),
        )
        .distinct()
        .select(
            "id",
            F.struct(*_LINE_KEY_COLUMNS, "id"),
            F.array_join(F.array_distinct(split_words("line")), " "),
        )
        .toDF("id", "place", "words")
    )
    other_lines = candidate_lines.rows.toDF("other_id", "other_place", "other_words")
    line_pairs = lookup_join(
        lookup_join(candidates.rows, candidate_lines.rows, "id"),
        other_lines,
        "other_id",
    )
    all_words = F.split(F.concat_ws(" ", "words", "other_words"), " ")
    is_similar = _meets_similarity_threshold(
        F.size(all_words) - F.size(F.array_distinct(all_words)),
        F.size(all_words),
        min_jaccard,
    )
    later_line = F.greatest("place", "other_place").alias("later")
    # An aggregate splits each line once, whereas a filter would repeat the split per reference.
    match_flags = line_pairs.groupBy(later_line).agg(
        F.bool_or(is_similar).alias("is_alike")
    )
    matched = materialize_step(match_flags.where("is_alike").select("later.*"))
    discard(candidates, line_refs, candidate_lines)
    return matched


def _retained_line_numbers(word_sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect line numbers per document for each word set's first line, excluding ``duplicates``."""
    first_lines = word_sets.select(
        *_DOCUMENT_KEY_COLUMNS, F.col("number").alias("first")
    )
    return (
        first_lines.unionByName(
            duplicates.select(*_LINE_KEY_COLUMNS), allowMissingColumns=True
        )
        # A document's lines are spread across partitions, so map-side aggregation saves nothing.
        .repartition(*_DOCUMENT_KEY_COLUMNS)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.array_except(F.collect_list("first"), F.collect_list("number")).alias(
                "kept"
            )
        )
    )


def _filter_document_lines(
    documents: DataFrame, retained_lines: DataFrame
) -> DataFrame:
    """Filter each document's text to the lines listed in ``retained_lines`` and any blank lines."""

    def rewrite_row(lines: Column) -> Column:
        line_numbers = F.transform(lines, lambda _, i: i)
        removal_candidates = F.array_except(line_numbers, F.coalesce("kept", F.array()))

        def drop_lines(removed: Column) -> Column:
            remaining = F.transform(
                F.array_except(line_numbers, removed), lambda i: lines[i]
            )
            text = F.when(F.size(removed) > 0, F.array_join(remaining, "\n")).otherwise(
                row["text"]
            )
            return row.withField("text", text).withField("removed_lines", removed)

        return evaluate_once(
            F.filter(removal_candidates, lambda i: has_word(lines[i])), drop_lines
        )

    row = F.col("row")
    keyed_rows = documents.drop("removed_lines").select(
        *document_key(), F.struct("*").alias("row")
    )
    rewritten = evaluate_once(split_lines(row["text"]), rewrite_row)
    return keyed_rows.join(
        retained_lines.hint("merge"), _DOCUMENT_KEY_COLUMNS, "left"
    ).select(F.inline(F.array(rewritten)))

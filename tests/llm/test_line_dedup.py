import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tallystar.llm.line_dedup import dedup_lines
from tallystar.session import scoped_settings
from tests.compare import records
from tests.llm.corpus import apply_random_edits, make_dataframe, random_words
from tests.measure import recorded_tasks


def brute_force(texts: list[str], threshold: str) -> list[tuple[str, list[int]]]:
    seen = []
    results = []
    min_jaccard = Fraction(threshold)
    for text in texts:
        retained, removed = [], []
        for line_number, line in enumerate(text.split("\n")):
            tokens = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if tokens and any(
                len(tokens & other) >= min_jaccard * len(tokens | other)
                for other in seen
            ):
                removed.append(line_number)
            else:
                retained.append(line)
            seen.append(tokens)
        results.append(("\n".join(retained), removed))
    return results


@pytest.mark.parametrize(("threshold", "counter_bits"), [("0.8", 20), ("0.5", 2)])
def test_similarity_join_matches_brute_force(spark, threshold, counter_bits):
    rng = random.Random(5)
    vocabulary = random_words(rng, 14)
    passage = random_words(rng, 20)
    long_passage = random_words(rng, 400)
    lines = [rng.choices(vocabulary, k=rng.randrange(13)) for _ in range(500)]
    lines += [
        apply_random_edits(rng, passage, rng.randrange(6))[rng.randrange(4) :]
        for _ in range(300)
    ]
    lines += [
        apply_random_edits(rng, long_passage, rng.randrange(15, 35))[
            rng.randrange(30) :
        ]
        for _ in range(20)
    ]
    rng.shuffle(lines)
    line_texts = [rng.choice([" ", "\t", "  "]).join(words) for words in lines]
    texts = [
        "\n".join(line_texts[start : start + 5])
        for start in range(0, len(line_texts), 5)
    ]
    documents = make_dataframe(spark, list(enumerate(texts))[::-1])
    result = dedup_lines(documents, float(threshold), counter_bits).orderBy("doc_id")
    actual = [(row["text"], row["removed_lines"]) for row in records(result)]
    assert actual == brute_force(texts, threshold)


def test_handles_edge_case_documents(spark, plans):
    long_text = "\n".join(f"w{n % 20_000}" for n in range(40_000))
    cases = [
        (None, "a b c d", "", (0,)),
        (1, "a b c d\n\n \nd c b a a\r", "a b c d\n\n ", (3,)),
        (2, "a b c d e\nA B C D", "A B C D", (0,)),
        (3, "a b c d e f", "", (0,)),
        *[(4, "listed twice", "listed twice", ())] * 2,
        (5, None, None, ()),
        (6, "", "", ()),
        (7, long_text, long_text[: len(long_text) // 2], tuple(range(20_000, 40_000))),
    ]
    documents = make_dataframe(spark, [case[:2] for case in cases])
    extra_cols = [
        "1 AS kept",
        "2 AS doc",
        "3 AS row",
        "4 AS `a.b`",
        "5 AS removed_lines",
    ]
    result = dedup_lines(documents.selectExpr("*", *extra_cols))
    rows = [(*row[:-1], tuple(row[-1])) for row in result.collect()]
    assert Counter(rows) == Counter(
        (doc_id, text, 1, 2, 3, 4, removed) for doc_id, _, text, removed in cases
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(result))


def test_shuffles_only_candidate_texts_for_verification(spark, tmp_path):
    # Each synthetic filler text is one long random word, so shuffle compression cannot shrink it.
    rng = random.Random(3)
    texts = ["a b c d", "a b c d e", *(rng.randbytes(10_000).hex() for _ in range(200))]
    documents = make_dataframe(spark, list(enumerate(texts)))
    with recorded_tasks(spark, tmp_path) as tasks:
        result = dedup_lines(documents)
    assert sum(task.bytes_shuffled for task in tasks) < sum(map(len, texts)) / 2
    changed = result.where("size(removed_lines) > 0")
    assert [(row["doc_id"], row["text"]) for row in records(changed)] == [(1, "")]


def test_shuffle_scales_linearly_with_fixed_vocabulary(spark, tmp_path):
    rng, shuffled_per_doc = random.Random(7), []
    vocabulary = random_words(rng, 1000)
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    for n_docs in 1500, 7500:
        texts = [" ".join(rng.sample(vocabulary, 30)) for _ in range(n_docs)]
        with scoped_settings(spark, no_broadcast), recorded_tasks(
            spark, tmp_path
        ) as tasks:
            result = dedup_lines(
                make_dataframe(spark, list(enumerate(texts))), counter_bits=14
            )
        shuffled_per_doc.append(sum(task.rows_shuffled for task in tasks) / n_docs)
        assert result.where("size(removed_lines) > 0").isEmpty()
    assert shuffled_per_doc[1] < 1.1 * shuffled_per_doc[0]


def test_near_duplicates_of_one_line_avoid_pairwise_comparison(spark, tmp_path):
    # Each variant matches the original, but most variant pairs fall just below the threshold.
    rng = random.Random(9)
    original = random_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, original, n_edits))
        for n_edits in [0, *[10] * 1000]
    ]
    with recorded_tasks(spark, tmp_path) as tasks:
        result = dedup_lines(make_dataframe(spark, list(enumerate(texts))))
    assert sum(task.rows_shuffled for task in tasks) < 150 * len(texts)
    assert [row["doc_id"] for row in records(result.where("text <> ''"))] == [0]


def test_plan_avoids_global_sort_and_deduplicates_tokens_outside_lambda(spark, plans):
    result = dedup_lines(make_dataframe(spark, [(2, "a b c d a"), (1, "a b c d e")]))
    plan_text = plans(result)
    assert "rangepartitioning" not in plan_text
    assert "array_remove(array_distinct(" in plan_text
    assert "transform(array_remove(" not in plan_text
    assert [row["text"] for row in records(result.orderBy("doc_id"))] == [
        "a b c d e",
        "",
    ]


def test_keeps_earliest_lines_of_large_group_within_one_document(spark):
    # Line lengths straddle the boundary at which a second bitmap is needed.
    rng = random.Random(11)
    passage = random_words(rng, 70)
    lines = [
        apply_random_edits(rng, passage, rng.randrange(12))[rng.randrange(10) :]
        for _ in range(400)
    ]
    text = "\n".join(map(" ".join, lines))
    actual = records(dedup_lines(make_dataframe(spark, [(-3, text)])))
    assert [(row["text"], row["removed_lines"]) for row in actual] == brute_force(
        [text], "0.8"
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_dataframe(spark, [])).isEmpty()

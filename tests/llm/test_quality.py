import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallystar.llm import jobs
from tallystar.llm.quality import (
    BASE_RULES,
    STYLE_RULES,
    Rule,
    RuleEstimate,
    apply_quality_rules,
    first_failed_rule,
    order_rules,
    plan_cascade,
)
from tests.compare import bag, query, records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, random_words


def reference_quality_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [x for x in text.split("\n") if re.search(word_pattern, x)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab# \n\t", k=rng.randrange(400))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\n \nx\n \nx\r\n"]
    texts.append(" ".join(random_words(rng, 150_000, "abc")))
    rows = [*enumerate(texts), (None, "a b"), (None, "a b")]
    make_dataframe(spark, rows).selectExpr("*", "1 AS kept").write.parquet(
        f"{tmp_path}/documents"
    )
    metrics_df = jobs.document_quality(spark, str(tmp_path))
    assert bag(metrics_df.drop("kept")) == Counter(
        (key, *reference_quality_metrics(text)) for key, text in rows
    )
    assert metrics_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_each_rule_rejects_matching_low_quality_text(spark, plans):
    words = random_words(random.Random(4), 90)
    lines = [" ".join(words[i : i + 9]) for i in range(0, 90, 9)]
    cases = {
        None: "\n".join(lines),
        "too_short": lines[0],
        "repeated_phrases": " ".join(words[:30] * 3),
        "odd_word_length": " ".join(word * 4 for word in words),
        "symbols": "$ ".join(words),
        "words_without_letters": " 1234 ".join(words),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\n".join(lines + lines[:1] * 4),
        "cut_off_lines": "...\n".join(lines),
        "bullet_lines": "\n".join(f"-{line}" for line in lines),
    }
    rows = [*cases.items(), ("too_short", None), ("too_short", ""), ("too_short", "")]
    rows.append((None, f"menu\n{' '.join(words)}\nmenu"))
    documents = make_dataframe(spark, rows, "expected string, text string")
    result_df = apply_quality_rules(
        documents.selectExpr("*", "'x' AS kept", "0 AS words")
    )
    expected = Counter((name, name, name is None) for name, _ in rows)
    assert bag(result_df, "expected", "rejected_by", "kept") == expected
    assert not re.search("Python|Arrow|Pandas", plans(result_df))
    assert apply_quality_rules(make_dataframe(spark, []), BASE_RULES).isEmpty()


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("costly", "cheap", "shadowed", "idle")]
    outcomes = {(1, 0, 0, 0): 40, (0, 1, 1, 0): 20, (0, 0, 0, 0): 40}
    cascade = order_rules(rules, [10, 1, 3, 2], Counter(outcomes))
    expected = [("cheap", 0.2), ("costly", 0.5), ("idle", 0), ("shadowed", 0)]
    assert [
        (estimate.rule.name, estimate.selectivity) for estimate in cascade
    ] == expected


def test_plan_cascade_puts_only_rejecting_rule_first(spark):
    documents = make_dataframe(
        spark, [(n, "LOUD WORDS" if n % 2 else "soft words") for n in range(400)]
    )
    first = plan_cascade(documents, STYLE_RULES[:4], sample_size=100)[0]
    assert (
        first.rule.name == "shouting"
        and 0.3 < first.selectivity < 0.7
        and first.cost > 0
    )


def test_cascade_short_circuits_on_first_failed_rule(spark):
    raising_rule = Rule("trap", lambda text, words: F.raise_error(text).cast("boolean"))
    cascade = [RuleEstimate(rule, 1, 1) for rule in (BASE_RULES[0], raising_rule)]
    rejected_by = first_failed_rule(cascade, F.col("text"), F.split("text", " "))
    texts_df = spark.range(1).selectExpr("string(id) AS text")
    assert texts_df.select(rejected_by).first()[0] == "too_short"


def test_rules_agree_with_sample_labels(spark, sample):
    labels = dict(bag(query(sample, "SELECT doc_id, quality FROM labels")).keys())
    rows = [
        row
        for row in records(jobs.document_quality(spark, sample))
        if row["doc_id"] in labels
    ]
    label_matches = [
        row["kept"] == labels[row["doc_id"]] for row in rows if not row["base_failed"]
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)

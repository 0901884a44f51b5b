"""Quality filter rules, run as a cascade that short-circuits on a document's first failure."""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.llm import text_statistics as statistics
from tallystar.llm.columns import evaluate_once, null_as_empty, split_words
from tallystar.llm.steps import materialize_step


@dataclass(frozen=True)
class Rule:
    """A rejection rule. ``fails`` takes a document's text and words; a null result passes."""

    name: str
    fails: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost in seconds per row, and its rejection rate among the rows that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _matching_line_fraction(text: Column, pattern: str) -> Column:
    def compute_fraction(lines: Column) -> Column:
        return F.try_divide(
            F.size(F.filter(lines, lambda line: line.rlike(pattern))), F.size(lines)
        )

    return evaluate_once(statistics.non_blank_lines(text), compute_fraction)


def _mean_word_length(words: Column) -> Column:
    return F.try_divide(statistics.count_characters(words), F.size(words))


MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

BASE_RULES = (
    Rule("too_short", lambda text, words: F.size(words) < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text, words: statistics.count_repeated_words(words)
        > MAX_REPEATED_SHARE * F.size(words),
    ),
)

# Most thresholds follow Rae et al. (2021), "Scaling Language Models", appendix A.
STYLE_RULES = (
    Rule(
        "odd_word_length", lambda text, words: ~_mean_word_length(words).between(3, 10)
    ),
    Rule(
        "symbols",
        lambda text, words: statistics.count_symbols(text) > 0.1 * F.size(words),
    ),
    Rule(
        "words_without_letters",
        lambda text, words: _count_matches(text, r"(?<!\S)[^\s\p{L}]++(?!\S)")
        > 0.2 * F.size(words),
    ),
    Rule(
        "shouting",
        lambda text, words: _count_matches(text, r"\p{Lu}{2,}+") > 0.3 * F.size(words),
    ),
    Rule(
        "repeated_lines",
        lambda text, words: statistics.duplicate_line_share(text) > 0.2,
    ),
    Rule(
        "cut_off_lines",
        lambda text, words: _matching_line_fraction(text, r"(\.\.\.|…)\s*+$") > 0.3,
    ),
    Rule(
        "bullet_lines",
        lambda text, words: _matching_line_fraction(text, r"^\s*+[-*•‣◦]") > 0.9,
    ),
)


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule], sample_size: int = 2000
) -> list[RuleEstimate]:
    """Profile each rule on at most ``sample_size`` texts and return estimates in cascade order.

    The sample only affects rule order, and so performance; it cannot change which documents pass.
    """
    if sample_size < 1:
        raise SettingsError("the cascade needs a sample of at least one row")
    fraction = min(1.0, sample_size / max(documents.count(), 1))
    texts = documents.select(null_as_empty("text").alias("text")).sample(
        fraction, seed=0
    )
    sample = materialize_step(
        texts.limit(sample_size).withColumn("words", split_words("text"))
    )

    def profile_predicate(predicate: Column) -> tuple[float, list[bool]]:
        start_time = time.perf_counter()
        results = sample.rows.select(
            predicate, F.size("words") + F.octet_length("text")
        ).collect()
        return time.perf_counter() - start_time, [bool(row[0]) for row in results]

    profiles = [
        profile_predicate(rule.fails(F.col("text"), F.col("words"))) for rule in rules
    ]
    overhead, _ = profile_predicate(F.lit(False))
    sample.discard()
    # Timing differences far below the job overhead are noise, so clamp them to avoid zero costs.
    costs = [
        max(elapsed - overhead, overhead / 10) / max(sample.row_count, 1)
        for elapsed, _ in profiles
    ]
    return order_rules(
        rules, costs, Counter(zip(*(results for _, results in profiles)))
    )


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcomes: Counter[tuple[bool, ...]]
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per unit cost among the rows not yet rejected.

    ``outcomes`` counts the sampled rows by which rules they fail. A rule made redundant by an
    earlier one moves to the end, where rules are ordered by ascending cost.
    """
    remaining, ordered = list(range(len(rules))), []
    while remaining:
        rejection_counts = {
            i: sum(n for failed, n in outcomes.items() if failed[i]) for i in remaining
        }
        best = min(remaining, key=lambda i: (-rejection_counts[i] / costs[i], costs[i]))
        selectivity = rejection_counts[best] / max(outcomes.total(), 1)
        ordered.append(RuleEstimate(rules[best], costs[best], selectivity))
        outcomes = Counter(
            {failed: n for failed, n in outcomes.items() if not failed[best]}
        )
        remaining.remove(best)
    return ordered


def first_failed_rule(
    cascade: Sequence[RuleEstimate], text: Column, words: Column
) -> Column:
    """Return the name of the first rule a text fails, or null. Later rules are not evaluated."""
    failures = (
        F.when(step.rule.fails(text, words), step.rule.name) for step in cascade
    )
    return F.coalesce(*failures, F.lit(None).cast("string"))


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` columns based on each full ``text``, without a shuffle.

    ``kept`` is deterministic. If a document fails several rules, ``rejected_by`` names the first
    one in this run's cascade order; see ``plan_cascade``.

    Null text is treated as empty, which the default rules reject. All rows are retained, including
    duplicates. Existing ``kept`` and ``rejected_by`` columns are overwritten and other columns are
    preserved. Empty input produces empty output.
    """
    cascade = plan_cascade(documents, rules, sample_size)
    text = null_as_empty("text")
    failed_rule = evaluate_once(
        split_words(text), lambda words: first_failed_rule(cascade, text, words)
    )
    return documents.withColumn("rejected_by", failed_rule).withColumn(
        "kept", F.isnull("rejected_by")
    )

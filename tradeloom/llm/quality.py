"""Score document quality with weak supervision, using only built-in DataFrame functions.

Each rule votes for a document, against it, or abstains. No labels are needed: expectation-maximisation estimates each
rule's accuracy from the agreement between rules, and the votes are combined into a probability that a document is good.
A single outlying metric therefore doesn't reject a good document, as it would if every rule had to pass.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.corpus import (
    ROW_KEY,
    WORD,
    bind,
    row_key,
    text_or_empty,
    drop_rejected_rows,
)
from tradeloom.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Signals computed by counting regex matches in the text.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": r"!",
    "n_punctuation_runs": r"[!-/:-@\[-`{-~]{3,}|!!|\?\?",
    "n_letterless_words": r"\s[^\s\p{L}]++(?!\S)",
    "n_short_words": r"\s\p{Ll}{1,3}+(?!\S)",
}

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 4.0
# Clip probabilities so that no rule can overrule all the others and neither class prior reaches zero.
_MAX_PROBABILITY = 0.99
# Lower bounds on rule accuracy for good and bad documents. They keep the classes identifiable for any class balance:
# otherwise one kind of junk could be learned as the good class, or a harmless trait of all documents as the bad one.
MIN_ACCURACIES = (0.9, 0.3)


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes 1 if ``measure`` is at or beyond ``good``, and -1 if at or beyond ``bad``.

    The measure is a SQL expression over the signals. The rule abstains when it is null or between the two thresholds.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        sign = 1 if self.good > self.bad else -1
        value = sign * F.expr(self.measure)
        return (
            F.when(value >= sign * self.good, 1)
            .when(value <= sign * self.bad, -1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.03, bad=0.1),
    Rule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", good=0.1, bad=0.3
    ),
    Rule(
        "punctuation_runs",
        "try_divide(n_punctuation_runs, n_words)",
        good=0.03,
        bad=0.15,
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.15, bad=0.3),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", good=0.05, bad=0.25),
    Rule("function_words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.05),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 5)", good=1.5, bad=2.5),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", good=0.3, bad=0.5),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.3, bad=0.6),
    Rule("finished_lines", "try_divide(n_finished_lines, n_lines)", good=0.9, bad=0.2),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy on good and on bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's vote weights, as log-odds of being good. Rules no better than chance get zero weight."""
        return [
            {
                1: max(0.0, math.log(sensitivity / (1 - specificity))),
                0: 0.0,
                -1: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds)
        for index, weights in enumerate(self.evidence()):
            log_odds += (
                F.when(votes[index] == 1, weights[1])
                .when(votes[index] == -1, weights[-1])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and the counts used by the rules. Runs in O(n log n) per text and requires no shuffle."""

    def build_signals(words: Column, lines: Column) -> Column:
        padded = F.concat(F.lit(" "), text_or_empty())
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_finished_lines": F.size(
                F.filter(
                    lines, lambda line: F.right(line, F.lit(4)).rlike(r"[.!?。]\W*$")
                )
            ),
            **{
                name: F.regexp_count(padded, F.lit(pattern))
                for name, pattern in _COUNT_PATTERNS.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)
    lines_with_words = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)
    )
    signals = bind(
        all_words,
        lambda words: bind(lines_with_words, lambda lines: build_signals(words, lines)),
    )
    return docs.select(*row_key(), F.inline(F.array(signals)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Candidates are found by hash, then verified by exact comparison."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _find_duplicates(packed_keys, lambda key: F.shiftright(key, 32))
    candidate_starts = F.transform(
        candidates, lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    repeated = _find_duplicates(candidate_ngrams, lambda item: item["words"])
    covered = F.flatten(
        F.transform(
            repeated["start"],
            lambda start: F.sequence(start, start + REPEAT_WINDOW - 1),
        )
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, F.size(F.array_distinct(covered))
    ).otherwise(0)


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    least_accuracies: tuple[float, float] = MIN_ACCURACIES,
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> LabelModel:
    """Fit a label model to the ``votes`` arrays of all rows using expectation-maximisation.

    Rows with identical votes are equivalent, so a single aggregation of at most 3 ** n_rules counts serves every step.
    """
    counts = dict(
        sorted(
            (tuple(votes), n)
            for votes, n in votes_df.groupBy("votes").count().collect()
        )
    )
    # Initialise documents with several negative votes as likely bad, since any one kind of junk passes most rules.
    posteriors = {votes: 0.5 ** (votes.count(-1) ** 2 / 3) for votes in counts}
    for _ in range(max_steps):
        model = _maximisation_step(counts, posteriors, n_rules, *least_accuracies)
        weights, prev_posteriors = model.evidence(), posteriors
        log_odds = {
            votes: model.prior_log_odds + sum(map(dict.get, weights, votes))
            for votes in counts
        }
        posteriors = {
            votes: 1 / (1 + math.exp(-value)) for votes, value in log_odds.items()
        }
        if all(
            abs(posteriors[votes] - prev_posteriors[votes]) < tolerance
            for votes in counts
        ):
            break
    return model


def _maximisation_step(
    counts: Mapping[tuple, int],
    posteriors: Mapping[tuple, float],
    n_rules: int,
    min_sensitivity: float,
    min_specificity: float,
) -> LabelModel:
    def estimate_rate(count: float, total: float, min_rate: float) -> float:
        return min(
            _MAX_PROBABILITY,
            max(
                min_rate,
                (count + _PRIOR_ACCURACY * _PRIOR_VOTES) / (total + _PRIOR_VOTES),
            ),
        )

    def estimate_accuracies(
        class_counts: Mapping[tuple, float], correct_vote: int, min_accuracy: float
    ) -> tuple[float, ...]:
        n_correct = [
            sum(n for votes, n in class_counts.items() if votes[rule] == correct_vote)
            for rule in range(n_rules)
        ]
        n_votes = [
            sum(n for votes, n in class_counts.items() if votes[rule])
            for rule in range(n_rules)
        ]
        return tuple(
            estimate_rate(count, total, min_accuracy)
            for count, total in zip(n_correct, n_votes)
        )

    good_counts = {votes: n * posteriors[votes] for votes, n in counts.items()}
    bad_counts = {votes: n - good_counts[votes] for votes, n in counts.items()}
    return LabelModel(
        estimate_rate(
            sum(good_counts.values()), sum(counts.values()), 1 - _MAX_PROBABILITY
        ),
        estimate_accuracies(good_counts, 1, min_sensitivity),
        estimate_accuracies(bad_counts, -1, min_specificity),
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's signals, ``objections`` (failed rules), ``quality_probability``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts under 50 words, including null and empty ones, and texts with over half their words in
    repeated trigrams. These are always rejected. Other rows are kept if they score at least ``min_probability``.
    Duplicate rows each count towards the accuracy estimates.
    """
    signals_df = materialize(quality_signals(docs), "quality-signals")
    votes_df = signals_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    model = fit_label_model(votes_df, len(rules))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    failed_rules = F.array(
        *(F.when(F.col("votes")[i] == -1, rule.name) for i, rule in enumerate(rules))
    )
    scored_df = votes_df.select(
        *signals_df.columns,
        F.array_compact(failed_rules).alias("objections"),
        bind(F.col("votes"), model.probability).alias("quality_probability"),
        base_failed.alias("base_failed"),
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Drop rows rejected by :func:`score_quality`, preserving all columns. Duplicates are kept or dropped together."""
    return drop_rejected_rows(
        docs, score_quality(docs, rules, min_probability), ~F.col("kept")
    )

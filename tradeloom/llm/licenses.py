"""Sentence-based license detection in a single projection, without a shuffle.

Each text is reduced to the identifiers of its known legal sentences, and ordered rules are matched against that
sequence. Matching ignores line wrapping, comment markers and copyright holders, but not missing or added clauses.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.corpus import bind, text_or_empty
from tradeloom.llm.license_rules import (
    NAME_SEPARATOR_PATTERN,
    CATEGORIES,
    LEGAL_HINTS,
    LEGAL_STEMS,
    LICENSE_NAME_PATTERN,
    DECLARATION_PREFIX_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A copyright or SPDX line counts as a sentence even without a full stop. Copyright lines are ignored in rule matching.
_LINE_SENTENCE_PATTERN = (
    r"(?m)^\W{0,8}(?:copyright\W{1,3}(?:c\b|\d)|spdx-license-identifier).*$"
)
_IGNORED_IDENTIFIERS = (UNKNOWN, "copyright")
_SENTENCE_END_PATTERN = (
    r"""(?<!\bv)(?<!\bver)[.!?]["')]{0,2}\s|:[ \t\r]*+\n|\n[ \t\r#*/;-]*+\n"""
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_stems: Sequence[str] = LEGAL_STEMS,
    legal_hints: Sequence[str] = LEGAL_HINTS,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, most restrictive ``category`` and legal ``sentences``.

    ``sentences`` lists identifiers in text order, with "unknown" for unrecognised wording. If no rule matches them,
    the category is "unknown". Null text and text without legal wording have the category "none". A sentence counts as
    legal wording if it contains one of ``legal_stems``, or contains one of ``legal_hints`` and matches a known pattern.

    A sentence or SPDX expression that grants or denies several licenses counts as one sentence per license. The most
    restrictive category is used even when the text offers a choice of licenses.
    """
    stem_pattern = _phrases_to_regex(legal_stems)
    candidate_pattern = f"{stem_pattern}|(?<![a-z])(?:{_phrases_to_regex(legal_hints)})"

    def classify_segment(segment: Column) -> Column:
        def classify_statements(has_stem: Column) -> Column:
            statements = bind(_normalise_sentence(segment), _split_by_license)
            return F.array_compact(
                F.transform(
                    statements,
                    lambda s: _classify_sentence(s, sentence_patterns, has_stem),
                )
            )

        return bind(segment.rlike(stem_pattern), classify_statements)

    def extract_ids(text: Column) -> Column:
        segments = F.split(
            F.regexp_replace(text, _LINE_SENTENCE_PATTERN, "\n\n$0\n\n"),
            _SENTENCE_END_PATTERN,
        )
        ids = F.flatten(
            F.transform(
                F.filter(segments, lambda s: s.rlike(candidate_pattern)),
                classify_segment,
            )
        )
        return F.when(text.rlike(candidate_pattern), ids).otherwise(F.array())

    def detect_licenses(sentence_ids: Column) -> Column:
        def build_result(matched: Column) -> Column:
            fallback = F.when(F.size(sentence_ids) > 0, UNKNOWN).otherwise(
                CATEGORIES[0]
            )
            category = F.coalesce(
                F.get(F.lit(list(CATEGORIES)), F.array_max(matched["strictness"])),
                fallback,
            )
            licenses = F.array_sort(F.array_distinct(matched["license"]))
            return F.struct(
                licenses.alias("licenses"),
                category.alias("category"),
                sentence_ids.alias("sentences"),
            )

        return bind(_match_rules(sentence_ids, rules), build_result)

    return docs.select(
        "doc_id",
        F.inline(
            F.array(bind(bind(F.lower(text_or_empty()), extract_ids), detect_licenses))
        ),
    )


def _phrases_to_regex(phrases: Sequence[str]) -> str:
    return "|".join(phrase.replace(" ", r"[\W_]+") for phrase in phrases)


def _normalise_sentence(sentence: Column) -> Column:
    words = F.regexp_replace(
        F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\d.]+", " "
    )
    return F.trim(F.regexp_replace(words, "licenc", "licens"))


def _split_by_license(sentence: Column) -> Column:
    """Split "under mit or gpl" into "under mit" and "under gpl". Sentences naming at most one license are unchanged."""

    def expand_declaration(declaration: Column) -> Column:
        names = F.regexp_extract_all(declaration, F.lit(LICENSE_NAME_PATTERN), 0)
        prefix_expr = F.regexp_extract(declaration, DECLARATION_PREFIX_PATTERN, 0)
        return bind(
            prefix_expr,
            lambda prefix: F.transform(names, lambda name: F.concat(prefix, name)),
        )

    declarations = F.regexp_extract_all(
        sentence,
        F.lit(
            f"{DECLARATION_PREFIX_PATTERN}{LICENSE_NAME_PATTERN}(?:{NAME_SEPARATOR_PATTERN}{LICENSE_NAME_PATTERN})*+"
        ),
        0,
    )
    statements = F.array_distinct(
        F.flatten(F.transform(declarations, expand_declaration))
    )
    return bind(
        statements,
        lambda expanded: F.when(F.size(expanded) > 1, expanded).otherwise(
            F.array(sentence)
        ),
    )


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str], has_stem: Column
) -> Column:
    """Return the sentence's identifier, or null for ordinary prose.

    A sentence is ordinary prose if it has no legal stem and is either unknown or a denial that names no license.
    """

    def keep_if_legal(name: Column) -> Column:
        return F.when(
            has_stem
            | ~name.isin(UNKNOWN, "denial")
            | sentence.rlike(DECLARATION_PREFIX_PATTERN + LICENSE_NAME_PATTERN),
            name,
        )

    matches = (
        F.when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
        for name, pattern in sentence_patterns.items()
    )
    return bind(F.coalesce(*matches, F.lit(UNKNOWN)), keep_if_legal)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules that match the identifiers, encoded as ``<first><second>``. Each rule consumes its matches."""

    def compile_rule(rule: LicenseRule) -> Column:
        steps = (
            rf"(?:\Q<{step.rstrip('?')}>\E)" + "?" * step.endswith("?")
            for step in rule.sequence.split()
        )
        fields = {
            "license": rule.license,
            "strictness": CATEGORIES.index(rule.category),
            "pattern": "".join(steps),
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def make_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = make_state(
            F.regexp_replace(acc.rest, rule.pattern, F.lit("<>")),
            F.array_append(acc.matched, rule),
        )
        return F.when(F.regexp_like(acc.rest, rule.pattern), updated).otherwise(acc)

    rule_array = F.array(*map(compile_rule, rules))
    relevant_ids = F.filter(
        sentence_ids, lambda name: ~name.isin(*_IGNORED_IDENTIFIERS)
    )
    sequence = F.array_join(
        F.transform(relevant_ids, lambda name: F.concat(F.lit("<"), name, F.lit(">"))),
        "",
    )
    empty = F.array().cast(
        "array<struct<license string, strictness int, pattern string>>"
    )
    return F.when(
        F.size(sentence_ids) > 0,
        F.aggregate(rule_array, make_state(sequence, empty), apply_rule).matched,
    ).otherwise(empty)

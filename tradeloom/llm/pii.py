"""Detect and redact PII, using validated regex patterns for fixed formats and a skip-chain CRF for free-form values.

The conditional random field (CRF) labels every token of every document. Its skip edges propagate the label of a mention
with clear context, such as a name after a title, to other occurrences of the same word in the document.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.crf import SkipChainCrf, fit_crf
from tradeloom.llm.pii_tokens import LABELS, Tokens
from tradeloom.llm.spans import SPANS_TYPE, Span, merge_spans, redact
from tradeloom.llm.tasks import decode_utf8, map_texts

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Written to avoid backtracking on any input: an email is matched from its @, and a number from its first digit.
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Small enough for the CRF messages of one slice to fit in the CPU cache.
_SLICE_BYTES = 128 * 1024
_SAMPLES_PER_STEP = 50
# Rarer words are out of vocabulary, so the model learns names from context instead of memorising them.
_MIN_SAMPLES_PER_WORD = 15


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) << (index & 1), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid ones are dropped without trying substrings."""
    return [
        *(Span("email", start, end) for start, end in _find_emails(text)),
        *(
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if _is_ip(match[0])
        ),
        *(
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(match[0])
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


@dataclass(frozen=True)
class PiiModel:
    """A fitted CRF and its vocabulary of word hashes."""

    vocabulary: pd.Index
    field: SkipChainCrf

    def find(
        self, texts: Sequence[str], min_probability: float = 0.9
    ) -> list[list[Span]]:
        """Return each text's pattern matches, plus runs of tokens with PII probability at least ``min_probability``."""
        pattern_spans = [match_patterns(text) for text in texts]
        tokens = Tokens.of(texts)
        if not len(tokens.words):
            return [merge_spans(spans, [], LABELS) for spans in pattern_spans]
        marginals = self.field.marginals(
            tokens.graph(self.vocabulary, pattern_spans)[0]
        )
        pii_indices = np.flatnonzero(marginals[0] <= 1 - min_probability)
        labels = np.zeros(len(tokens.words), np.int64)
        labels[pii_indices] = 1 + marginals[1:, pii_indices].argmax(axis=0)
        return [
            merge_spans(*spans, LABELS)
            for spans in zip(pattern_spans, tokens.spans(labels, len(texts)))
        ]


def fit_pii_model(samples: DataFrame, max_samples: int = 5_000) -> PiiModel:
    """Fit the CRF on short passages, given as rows of ``text`` and ``spans`` with kinds from ``LABELS``.

    At most ``max_samples`` rows are sampled by hash and collected to the driver. Pattern matches are always added to
    the labels. Rows without text are ignored, and null ``spans`` are treated as empty.
    """
    sampled_df = (
        samples.where(F.col("text").rlike(r"[\p{L}0-9]"))
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_samples)
    )
    rows = sampled_df.select("text", "spans").collect()
    if not rows:
        raise ValueError("there is no labelled text to fit the model to")
    all_tokens = Tokens.of([row.text for row in rows])
    doc_frequency = pd.Series(all_tokens.texts).groupby(all_tokens.words).nunique()
    vocabulary = doc_frequency.index[doc_frequency >= _MIN_SAMPLES_PER_WORD]

    batches = []
    for batch in batched(rows, _SAMPLES_PER_STEP):
        tokens, pattern_spans = Tokens.of([row.text for row in batch]), [
            match_patterns(row.text) for row in batch
        ]
        graph, n_features = tokens.graph(vocabulary, pattern_spans)
        batches.append(
            (
                graph,
                tokens.labels(
                    [
                        [*(row.spans or []), *spans]
                        for row, spans in zip(batch, pattern_spans)
                    ]
                ),
            )
        )
    return PiiModel(vocabulary, fit_crf(batches, n_features, len(LABELS)))


def scan_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans sorted by start offset and then ``LABELS`` order.

    All pattern matches are reported, including overlapping ones, and the CRF adds spans they don't cover. Null text has
    no spans. No shuffle is required. The model is broadcast; the training sample limit bounds its size.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        ["doc_id"],
        lambda utf8: [broadcast_model.value.find(decode_utf8(utf8))],
        f"spans {SPANS_TYPE}",
        _SLICE_BYTES,
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the spans found by :func:`scan_pii` with placeholders such as ``[EMAIL]``, keeping all rows and columns.

    Rows without PII, including those with null text, are unchanged. Redacted rows have ``n_chars`` updated, if present.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def redact_batch(utf8: list[bytes]) -> list[list]:
        texts = decode_utf8(utf8)
        return [
            [
                redact(text, spans) if spans else None
                for text, spans in zip(texts, broadcast_model.value.find(texts))
            ]
        ]

    redacted_df = map_texts(
        docs,
        [F.struct("*").alias("row")],
        redact_batch,
        "redacted string",
        _SLICE_BYTES,
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")

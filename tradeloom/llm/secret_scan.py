"""Detect credentials using regexes for known formats and two character-level Markov models for all others.

One model is fitted to random strings and the other to ordinary identifiers. A long token is classified as a secret if
it is much more likely under the first model than under the second, as measured by the log-likelihood ratio.
"""

import random
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.llm.corpus import sample_passages
from tradeloom.llm.spans import SPANS_TYPE, Span, merge_spans
from tradeloom.llm.tasks import decode_utf8, map_texts
from tradeloom.sources.small import create_local_df

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known formats: an assignment to a credential-like name, a cloud access key, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

# Characters allowed in scored tokens. Any other character, and start-of-token padding, is encoded as 0.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_CANDIDATE_PATTERN = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}+(?!\w)")
_CHARACTER_CODES = np.array([_ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_CONTEXT_LENGTH = 2
_SMOOTHING = 8.0
# Fraction of an identifier's characters modelled as random, so a single abbreviation can't cause a false positive.
_IRREGULAR_FRACTION = 0.1

# Common key encodings: hexadecimal, base 32, 36, 62 and 64, and letters only.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_letters,
)
# Words commonly used in identifiers, included in case the corpus sample contains few of them.
_IDENTIFIER_WORDS = """
    abstract access account adapter add address api application array async auth backup batch buffer build builder
    bytes cache callback check class client column config connection content context controller convert count create
    current customer data database date debug default delete document download element engine error event exception
    export factory field file filter find format from function get group handler header helper http id image import
    index input instance interface item java job json key length library limit list load local lock log main manager map
    max message method min model module name network node number object open option order output package page parse path
    policy process project property provider public python query queue read record remove request resource response
    result retry row run schema search server service session set size source sql src start state status stream string
    system table task test text thread time timeout to type update url user util validate value version view window with
    worker write xml zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random string vs. identifier) for each character given its preceding context."""

    log_ratios: np.ndarray

    def scores(self, tokens: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each token. A positive score means the random-string model fits better."""
        codes = _encode_characters(
            "".join(" " * _CONTEXT_LENGTH + token for token in tokens)
        )
        ngrams = tuple(
            codes[offset : len(codes) - _CONTEXT_LENGTH + offset]
            for offset in range(_CONTEXT_LENGTH + 1)
        )
        token_idx = np.repeat(
            np.arange(len(tokens)), [len(t) + _CONTEXT_LENGTH for t in tokens]
        )[_CONTEXT_LENGTH:]
        return np.bincount(
            token_idx, self.log_ratios[ngrams] * (ngrams[-1] > 0), minlength=len(tokens)
        )


def _encode_characters(text: str) -> np.ndarray:
    return _CHARACTER_CODES[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both models to a DataFrame of ``token`` and ``is_secret``, ignoring rows where either is null.

    The input can be any size: Spark aggregates the transitions and collects only the counts, whose number is bounded
    by the alphabet.
    """
    padded = F.concat(
        F.lit(" " * _CONTEXT_LENGTH), F.regexp_replace("token", f"[^{_ALPHABET}]", " ")
    )
    ngrams = F.regexp_extract_all(padded, F.lit(rf"(?=(.{{{_CONTEXT_LENGTH}}}\S))"), 1)
    transitions = samples.filter("is_secret IS NOT NULL").select(
        F.col("is_secret").cast("int"), F.explode(ngrams)
    )
    ngram_counts = transitions.groupBy("is_secret", "col").count().toArrow()
    counts = np.zeros((2, *[len(_ALPHABET) + 1] * (_CONTEXT_LENGTH + 1)))
    codes = _encode_characters("".join(ngram_counts["col"].to_pylist())).reshape(
        -1, _CONTEXT_LENGTH + 1
    )
    counts[(ngram_counts["is_secret"].to_numpy(), *codes.T)] = ngram_counts[
        "count"
    ].to_numpy()
    identifier_probs, secret_probs = map(_transition_probabilities, counts)
    identifier_probs += _IRREGULAR_FRACTION * (secret_probs - identifier_probs)
    return SecretModel(np.log(secret_probs / identifier_probs).astype(np.float32))


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities, smoothing each order towards the next lower one to discount rare contexts."""
    lower_order_probs = (
        _transition_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    return (counts + _SMOOTHING * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + _SMOOTHING
    )


def generate_labelled_tokens(
    docs: DataFrame, per_label: int = 10_000, max_passages: int = 2_000, seed: int = 1
) -> DataFrame:
    """Generate training data for an unlabelled corpus: ``per_label`` random keys and as many synthetic identifiers.

    The identifiers include words sampled from at most ``max_passages`` passages of the corpus, so that long words in
    its languages aren't flagged as secrets.
    """
    rng = random.Random(seed)
    text = " ".join(sample_passages(docs, max_passages, seed))
    corpus_words = sorted(
        {word.lower() for word in re.findall(r"\b[A-Z]?[a-z]{2,}\b", text)}
    )
    vocabularies = (_IDENTIFIER_WORDS, corpus_words or _IDENTIFIER_WORDS)

    def generate_identifier() -> str:
        parts = rng.choices(rng.choice(vocabularies), k=rng.randint(2, 4))
        if rng.random() < 0.4:
            parts.insert(
                rng.randint(0, len(parts)), str(rng.randrange(10 ** rng.randint(1, 8)))
            )
        if rng.random() < 0.1:
            parts = [str(rng.randrange(10 ** rng.randint(2, 8))) for _ in parts]
        apply_case = rng.choice(
            [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
        )
        return rng.choice(["", "", "_", "_", "-", "/"]).join(map(apply_case, parts))

    keys = [
        ("".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 64))), True)
        for _ in range(per_label)
    ]
    identifiers = [(generate_identifier(), False) for _ in range(per_label)]
    return create_local_df(
        docs.sparkSession,
        keys + identifiers,
        StructType.fromDDL("token string, is_secret boolean"),
    )


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each known format. An assignment's span includes the name."""
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _ACCESS_KEY_PATTERN.finditer(text), _HEX_PATTERN.finditer(text)),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    ]


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = 12.0
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start and then by ``KINDS`` order.

    All pattern matches are reported, even if they overlap. A ``random`` span is added for each token of 16 or more
    characters that scores at least ``min_log_ratio`` and isn't fully covered by pattern matches. Null text yields no
    spans. No shuffle is required.
    """

    def scan_batch(utf8_texts: list[bytes]) -> list[list]:
        texts = decode_utf8(utf8_texts)
        candidates = [
            (row, match)
            for row, text in enumerate(texts)
            for match in _CANDIDATE_PATTERN.finditer(text)
        ]
        model_spans = [[] for _ in texts]
        for (row, match), score in zip(
            candidates, model.scores([match[0] for _, match in candidates])
        ):
            if score >= min_log_ratio:
                model_spans[row].append(Span("random", *match.span(), learned=True))
        return [
            [
                merge_spans(match_patterns(text), spans, KINDS)
                for text, spans in zip(texts, model_spans)
            ]
        ]

    return map_texts(docs, ["doc_id"], scan_batch, f"spans {SPANS_TYPE}")

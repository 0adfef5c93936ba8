"""Plain Python reference implementations of the operators. Documents are ``(doc_id, text)`` pairs with unique ids."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def span_counts_and_digest(text, patterns):
    """Return span counts per kind and a digest of all spans. ``patterns`` maps each kind to ``(regex, validator)``."""
    spans = [
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    counts = [
        sum(kind_index == i for _, kind_index, _ in spans) for i in range(len(patterns))
    ]
    return *counts, sha256(",".join(span for _, _, span in sorted(spans)))


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * d - 9 if d > 4 else 2 * d for d in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, root_by_node = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += neighbours[node]
    return root_by_node


def expected_near_duplicates(docs):
    simhashes = {doc_id: fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, x in simhashes.items()
        for b, y in simhashes.items()
        if a < b and (x ^ y).bit_count() <= 4
    ]
    return [
        (doc_id, f"{simhashes[doc_id]:016x}", root)
        for doc_id, root in components(simhashes, edges).items()
    ]


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := normalised_words(text):
            for ngram in sliding_windows(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    rows = []
    for doc_id, text in docs:
        words = normalised_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                len(matched_ids),
                digest,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return rows


def expected_quality_counts(text):
    words = split_words(text)
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    is_low_quality = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_low_quality,
    )


def expected_passage_dedup(docs, length=13):
    """Remove passages that also occur in a document with a smaller id. Null and duplicate ids are allowed."""
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in sliding_windows(split_words(text), length):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    rows = []
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, length)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + length))
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return rows


def expected_mix_targets(sizes):
    """Compute each source's target size in the mix, given a mapping of sources to input sizes."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3.0 * sizes[source]
            del weights[source]
    return targets

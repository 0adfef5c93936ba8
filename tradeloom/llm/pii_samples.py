"""Generate labelled training samples by injecting synthetic PII into passages from an unlabelled corpus.

Names and numbers are generated at random, so a model learns their context and shape rather than the values.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tradeloom.llm.corpus import sample_passages
from tradeloom.sources.small import create_local_df

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"

# Templates that introduce PII, in English, German, French and Spanish. Each placeholder names the kind of its value.
_PII_TEMPLATES = """
    Mr. {name}|Mrs. {name}|Ms. {name}|Dr. {name}|Prof. {name}|Mr {name}|Mrs {name}|Miss {name}|Dear {name},
    my name is {name}|Name: {name}|named {name}|signed by {name}|written by {name}|please contact {name}
    Sincerely, {name}|Regards, {name}|patient {name}|{name} was born|Herr {name}|Frau {name}|mein Name ist {name}
    Monsieur {name}|Madame {name}|je m'appelle {name}|Señor {name}|Señora {name}|me llamo {name}
    lives at {address}|Address: {address}|ship to {address}|resides at {address}|{address}|Adresse: {address}
    phone: {phone}|Tel. {phone}|call {phone}|call me at {phone}|mobile {phone}|fax: {phone}|Telefon: {phone}
    téléphone : {phone}|teléfono {phone}|phone number {phone}
    SSN {id_number}|SSN: {id_number}|passport {id_number}|passport number {id_number}|account number {id_number}
    social security number {id_number}|tax ID: {id_number}|licence no. {id_number}|IBAN {id_number}
    card ending {card}|card ending in {card}|Visa {card}|Mastercard {card}|card number: {card}
    write to {email}|email: {email}|mail {email}
"""
# Hard negatives: phrases with capitalised words and numbers that are not PII.
_NEGATIVE_TEMPLATES = """
    in {word}|the {word} project|near {word}|the city of {word}|{word}|by {word}|is {word}|at {word}|Version {number}
    order {number}|in {number}|page {number}|total: {number}|{number}|number {number}|at {number}
    the name of the|call it|in contact with|on the street|address the|the phone. {word}|a name. {word}|the card
    the account of|written in {word}|signed in {number}|a dot on the|the mail|look at the|{word} was built
"""
_GIVEN_NAMES = """
    Ahmed Alice Ana Anna Carlos Carmen Daniel David Elena Elizabeth Emma Fatima Hans James Jane Jean Jennifer John José
    Juan Julia Klaus Laura Linda Luis Maria Marie Mary Michael Olga Paul Peter Pierre Priya Robert Sarah Sophie Thomas
""".split()
_STREET_TEMPLATES = """
    {n} {w} Street|{n} {w} Road|{n} {w} Avenue|{n} {w} Lane|{n} {w} Drive|{w} Straße {n}|{n} rue {w}|Calle {w} {n}
"""
# In these formats, 9 stands for any digit and X for any upper-case letter.
_NUMBER_FORMATS = {
    "phone": (
        "999-999-9999",
        "999 999 9999",
        "999.999.9999",
        "099 9999 9999",
        "09 99 99 99 99",
        "0999/9999999",
    ),
    "id_number": (
        "999-99-9999",
        "X99999999",
        "XX9999999",
        "999999999",
        "XX99 9999 9999 9999",
    ),
    "card": ("9999", "9999", "9999 9999 9999 9999"),
    "number": (
        "9",
        "99",
        "999",
        "9999",
        "9.9",
        "9999-99-99",
        "99/99/9999",
        "999,999",
        "99999999",
        "9999999999999999",
    ),
}
_FILLER_TEXT = "It was late when the train came in. Nobody on the platform knew why, and the board showed only the time."


def _parse_templates(text: str) -> list[str]:
    return [
        template
        for line in text.strip().splitlines()
        for template in line.strip().split("|")
    ]


def _random_word(rng: random.Random) -> str:
    syllables = [
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    ]
    return "".join(syllables).capitalize()


def _value(kind: str, rng: random.Random) -> str:
    if kind in _NUMBER_FORMATS:
        alphabets = {"9": string.digits, "X": string.ascii_uppercase}
        return "".join(
            rng.choice(alphabets.get(char, char))
            for char in rng.choice(_NUMBER_FORMATS[kind])
        )
    if kind == "name":
        return rng.choice(
            ["", f"{_random_word(rng)} ", f"{rng.choice(_GIVEN_NAMES)} "]
        ) + _random_word(rng)
    if kind == "address":
        return rng.choice(_parse_templates(_STREET_TEMPLATES)).format(
            n=rng.randint(1, 10 ** rng.randint(1, 4)), w=_random_word(rng)
        )
    if kind == "email":
        template = rng.choice(
            ["{} at {} dot com", "{} [at] {} [dot] org", "{}@{}.example.net"]
        )
        return template.format(_random_word(rng), _random_word(rng)).lower()
    return " ".join(_random_word(rng) for _ in range(rng.randint(1, 2)))


def _generate_insertions(
    template: str, rng: random.Random
) -> list[list[tuple[str, str | None]]]:
    """Return the filled template and any standalone repeats of its value, as (text, PII kind or None) segments."""
    prefix, *rest = re.split(r"[{}]", template)
    if not rest:
        return [[(template, None)]]
    kind, suffix = rest
    value = _value(kind, rng)
    label = None if kind in ("word", "number") else kind
    last_word = value.split()[-1]
    variants = (
        [value, last_word, last_word, value.upper(), last_word.lower(), f"{last_word}s"]
        if kind in ("name", "word")
        else [value]
    )
    n_repeats = 0 if kind == "email" else rng.choice([0, 0, 1, 1, 2, 4])
    return [
        [(prefix, None), (value, label), (suffix, None)],
        *([(rng.choice(variants), label)] for _ in range(n_repeats)),
    ]


def inject_pii(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Insert synthetic PII and hard negatives between the words of a passage. Return the text and its PII spans."""
    templates = rng.choices(
        _parse_templates(_PII_TEMPLATES), k=rng.randint(0, 2)
    ) + rng.choices(_parse_templates(_NEGATIVE_TEMPLATES), k=rng.randint(0, 2))
    chunks = [[(word, None)] for word in passage.split(" ")]
    for template in templates:
        for insertion in _generate_insertions(template, rng):
            chunks.insert(rng.randint(0, len(chunks)), insertion)
    text, spans = "", []
    for chunk in chunks:
        for segment, kind in chunk:
            if kind:
                spans.append((kind, len(text), len(text) + len(segment)))
            text += segment
        text += (
            rng.choice([" "] * 6 + [", ", ". "])
            if any(kind for _, kind in chunk)
            else " "
        )
    return text.rstrip(), spans


def generate_labelled_passages(
    docs: DataFrame, n_samples: int = 3_000, seed: int = 1
) -> DataFrame:
    """Generate ``n_samples`` rows of ``text`` and ``spans`` from up to ``n_samples`` corpus passages."""
    rng = random.Random(seed)
    passages = sample_passages(docs, n_samples, seed) or [_FILLER_TEXT]
    samples = [inject_pii(passages[i % len(passages)], rng) for i in range(n_samples)]
    return create_local_df(
        docs.sparkSession, samples, StructType.fromDDL(LABELLED_SCHEMA)
    )

"""Helpers for building test documents. All texts in this module are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.helpers import create_df, write_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row text_hash utf8 size pool ticket spans redacted fingerprint n_words kept version count pos col".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "ÉCOLE İ ß \u212a \xa0\u2003\x85\x1c joined\x00by odd 𝔈 spaces",
    "a a a a a a a a a a a a a a a a a a a a",
    "line\n\nline\r\nline\n \nline",
    "x" * 50_000,
    "7" * 20_000,
]

_SHORT_WORDS = "the of and to in a is it for on was as".split()


def generate_prose(seed, n_words=120):
    """Generate sentences of synthetic words; each seed produces a different text."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        long_word = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choice(_SHORT_WORDS) if i % 3 == 1 else long_word
        word = word.capitalize() if i % 12 == 0 else word
        words.append(f"{word}." if i % 12 == 11 or i == n_words - 1 else word)
    return " ".join(words)


def random_concatenations(fragments, n_texts, max_fragments, seed=1):
    """Generate ``n_texts`` strings, each concatenating up to ``max_fragments`` random fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def documents(spark, rows):
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_tables(data_dir, docs, benchmark_items=(), columns=DOCUMENTS_SCHEMA):
    """Write the documents and benchmark Parquet tables and return their directory. Requires an active SparkSession."""
    for name, ddl, rows in [
        ("documents", columns, docs),
        ("benchmark", "item_id long, text string", benchmark_items),
    ]:
        schema = StructType.fromDDL(ddl)
        write_parquet(
            data_dir / f"{name}.parquet",
            schema,
            [dict(zip(schema.names, row)) for row in rows],
        )
    return str(data_dir)


def read_table_rows(data_dir, table, *columns):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]

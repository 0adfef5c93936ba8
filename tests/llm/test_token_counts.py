import os
import random

import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_concatenations,
    read_table_rows,
    with_conflicting_columns,
    write_tables,
)
from tradeloom.llm import queries
from tradeloom.llm.token_counts import DEFAULT_TOKENIZER, BytePairModel, count_tokens


@pytest.fixture(scope="module")
def model():
    return BytePairModel.load()


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_counts_match_reference_for_contractions_whitespace_and_special_tokens(model):
    fragments = [*"'''  \t\n\r\x0b\x1c\x85\xa0\u2003stmdreSvl07²é中!.\x00😀\u0301"]
    fragments += ["'ll", "'re", "the", "aaa", "<|endoftext|>", "<|end"]
    texts = random_concatenations(fragments, 20_000, 10)
    assert model.count(texts).tolist() == reference_token_counts(texts)


def test_counts_match_reference_for_random_unicode_characters(model):
    rng = random.Random(1)
    code_points = [
        code_point
        for code_point in rng.sample(range(0x32000), 20_000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    assert model.count(texts).tolist() == reference_token_counts(texts)


def test_token_report_matches_reference(spark, small_dir, tmp_path):
    long_word = "".join(random.Random(2).choices("abcdefghij", k=20_000))
    extra_texts = [*EDGE_CASE_TEXTS, long_word, " a" * 1024, " a" * 1025, " " * 9_999]
    docs = read_table_rows(small_dir, "documents", "doc_id", "text") + list(
        enumerate(extra_texts, 1_000)
    )
    counts = reference_token_counts(text for _, text in docs)
    expected = [
        (doc_id, len((text or "").encode()), n, n > 1024)
        for (doc_id, text), n in zip(docs, counts)
    ]
    assert_same_rows(
        queries.token_report(spark, write_tables(tmp_path, docs)), expected
    )


def test_handles_nulls_duplicates_and_empty_table(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a b"), (1, None), (1, None)])
    )
    assert_same_rows(count_tokens(docs_df, model), [(None, 3, 2), (1, 0, 0), (1, 0, 0)])
    assert count_tokens(docs_df.limit(0), model).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )

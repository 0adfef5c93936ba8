"""Predefined corpus reports. Each takes a session and a data directory, and applies one operator to a whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.corpus import BROADCAST_BYTES, word_count
from tradeloom.llm.decontamination import find_contamination
from tradeloom.llm.licenses import scan_licenses
from tradeloom.llm.mixing import cyclic_weights, plan_mix
from tradeloom.llm.pii import PATTERN_KINDS as PII_KINDS
from tradeloom.llm.pii import fit_pii_model, scan_pii
from tradeloom.llm.pii_samples import generate_labelled_passages
from tradeloom.llm.quality import score_quality
from tradeloom.llm.secret_scan import PATTERN_KINDS as SECRET_KINDS
from tradeloom.llm.secret_scan import (
    fit_secret_model,
    generate_labelled_tokens,
    scan_secrets,
)
from tradeloom.llm.simhash import near_duplicate_groups
from tradeloom.llm.spans import format_spans
from tradeloom.llm.substrings import remove_repeated_passages
from tradeloom.llm.token_counts import BytePairModel, count_tokens
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import spread
from tradeloom.sources.tables import load_table

CONTEXT_TOKENS = 1024


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table, partitioned across the cores even if it is a single small file."""
    return spread(load_table(spark, data_dir, "documents"))


def _span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    counts = (
        F.size(pattern_spans) - F.size(F.array_remove(pattern_spans["kind"], kind))
        for kind in kinds
    )
    return spans_df.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in zip(kinds, counts)),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_learned"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials: match counts per pattern, a digest of those matches, and all spans."""
    docs = load_documents(spark, data_dir)
    return _span_report(
        scan_secrets(docs, fit_secret_model(generate_labelled_tokens(docs))),
        SECRET_KINDS,
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(load_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with ``benchmark``, the matching items, and whether it is contaminated."""
    contamination_df = find_contamination(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: match counts per pattern, a digest of those matches, and all spans."""
    docs = load_documents(spark, data_dir)
    return _span_report(
        scan_pii(docs, fit_pii_model(generate_labelled_passages(docs))), PII_KINDS
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source target and sampled word count, with source weights cycling through 1, 2 and 3."""
    sizes_df = materialize(
        load_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "sizes",
    )
    mix = plan_mix(sizes_df, cyclic_weights(sizes_df), size=F.col("size"))
    sampled_df = mix.draw(sizes_df).selectExpr(
        "row.doc_id", "string(row.source) AS source", "size", "size(draws) AS n_copies"
    )
    quotas_df = mix.quotas.select("source", "source_size", "target")
    joined_df = lookup_join(
        sampled_df,
        quotas_df,
        ["source"],
        null_safe=True,
        broadcast_bytes=BROADCAST_BYTES,
        key_source=sizes_df,
    )
    sampled_size = F.expr("size * n_copies AS taken")
    return joined_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "n_copies"
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the ``CONTEXT_TOKENS`` context window."""
    counts_df = count_tokens(
        load_documents(spark, data_dir), BytePairModel.load(tokenizer_path)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences, their most restrictive category, and the declaring sentences."""
    licenses_df = scan_licenses(load_documents(spark, data_dir))
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentences")}
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is kept, its quality probability, and the rules it failed."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("objections", ",").alias("objections")
    scored_df = score_quality(load_documents(spark, data_dir))
    return scored_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        failed_rules,
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words repeat an earlier document's passage, and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(load_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )

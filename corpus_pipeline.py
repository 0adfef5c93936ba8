"""From raw documents to a training mix: quality, near duplicates, benchmark text, personal data, source weights.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. Results are written as Parquet to the shared checkpoint directory, so losing an executor recomputes only
part of one stage. All stages accept empty tables and null values, and pass extra columns through unchanged.

Usage: ``spark-submit corpus_pipeline.py <data directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.decontamination import drop_contaminated
from tradeloom.llm.mixing import cyclic_weights, plan_mix
from tradeloom.llm.pii import fit_pii_model, redact_pii
from tradeloom.llm.pii_samples import generate_labelled_passages
from tradeloom.llm.quality import drop_low_quality
from tradeloom.llm.queries import load_documents
from tradeloom.llm.simhash import drop_near_duplicates
from tradeloom.session import build_session
from tradeloom.sources.scratch import new_scratch_path, scratch_scope
from tradeloom.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null, empty and short texts. Duplicates are all kept or all dropped."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text matches the ``benchmark`` table. Texts without words are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without detected PII are unchanged."""
    return redact_pii(docs, fit_pii_model(generate_labelled_passages(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3, returning one row per sampled copy. Texts without words are excluded."""
    return plan_mix(docs, cyclic_weights(docs)).corpus(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the mixed corpus."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixed corpus")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Pipeline that turns raw documents into token files for a filtered, rebalanced training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels``
and ``benchmark`` tables. Every stage except the last returns rows of ``docs`` with all input
columns preserved, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm import jobs
from wearwatch.llm.mixing import sample_mixture
from wearwatch.llm.selection import exclude_documents
from wearwatch.llm.simhash import find_near_duplicates
from wearwatch.session import small_arrow_batches
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-scoring documents.

    Null and empty texts are scored by the classifier's bias term. Without labels, all rows are kept.
    The result is materialized here to limit Arrow batches to a few megabytes of text in any session.
    """
    score = jobs.fit_quality_score(docs, read_table(spark, sf_dir, "labels"))
    with small_arrow_batches(spark):
        return staged(docs.filter(score >= jobs.MIN_QUALITY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Rows with the same id, including null, are kept or
    dropped together.
    """
    clusters = find_near_duplicates(docs)
    return exclude_documents(docs, clusters.filter("NOT doc_id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped
    together.
    """
    overlap = jobs.compute_benchmark_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, overlap.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain, language and source weights.

    Upsampling may return a document from an underrepresented source as two identical rows. A null
    language or source forms its own stratum, and a null text counts as zero tokens.
    """
    return sample_mixture(docs, jobs.training_recipe(), jobs.word_count(), epoch=None)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``out_dir`` or a new shared directory, and list its contents.

    Duplicate rows are all written. A null or empty text produces only the end-of-text token id.
    """
    return jobs.export_tokens(docs, out_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    (_, first_stage), *middle_stages, (_, export_stage) = STAGES
    docs = first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    for _, stage in middle_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return staged(export_stage(spark, docs, sf_dir, out_dir))

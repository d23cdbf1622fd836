"""Jobs that run each operator with production settings on the full tables in a data folder.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count, when

from wearwatch.llm.contamination import measure_contamination
from wearwatch.llm.exact_dedup import find_exact_duplicates
from wearwatch.llm.language_id import fit_language_identifier
from wearwatch.llm.language_model import score_documents
from wearwatch.llm.mixing import MixtureLevel, MixtureRecipe, sample_mixture
from wearwatch.llm.phrase_index import PhraseIndex
from wearwatch.llm.quality import fit_quality_model
from wearwatch.llm.simhash import find_near_duplicates
from wearwatch.llm.token_counts import PieceCounter, sentencepiece_to_wordpiece
from wearwatch.llm.token_files import read_token_files, write_token_files
from wearwatch.llm.tokenizing import DocumentEncoder, tokenizer_file
from wearwatch.llm.url_filter import (
    ListedRule,
    host_contains_word,
    classify_urls,
    mine_rules,
)
from wearwatch.sources.folders import output_folder, create_scratch_folder
from wearwatch.sources.tables import read_table

MIN_QUALITY = 0.7
END_TOKEN_ID = 2

URL_RULES = (
    ListedRule("block", "net"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
)

# Gambling, pharmacy spam and adult keywords. A page whose host contains one is labelled unwanted.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "lottery",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Curated sources by domain. All other sources default to the "web" domain.
DOMAINS = {
    "encyclopedias": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6"),
    "news": ("src7", "src8", "src9", "src10"),
}
DOMAIN_WEIGHTS = {"web": 45, "encyclopedias": 20, "books": 20, "news": 15}
LANGUAGE_WEIGHTS = {"en": 50, "de": 17, "fr": 17, "es": 15}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from the labels.

    A page is an unwanted training example if it is labelled toxic or low quality or, because labels
    are scarce, if its host contains one of the ``SPAM_WORDS``. These words do not block pages
    directly: they and co-occurring tokens must meet the same mining criteria as any other token.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    is_unwanted = when(host_contains_word(SPAM_WORDS), True).otherwise(col("unwanted"))
    examples = pages.join(labels, "page_id", "left").withColumn("unwanted", is_unwanted)
    return classify_urls(pages, mine_rules(examples), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 25% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to ``out_dir`` and return a summary of the output."""
    return export_tokens(read_table(spark, data_dir, "documents"), out_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item.

    A document is contaminated if at least 5% of its words are covered.
    """
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_language_identifier(docs.filter(~_is_held_out())).identify()
    identified = docs.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("found")
    )
    return identified.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per document per epoch it is sampled in."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return sample_mixture(docs, training_recipe(), col("n_tokens"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text and mark the largest ``doc_id`` in each group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by linking SimHash fingerprints within a Hamming distance of 2."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a model trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), _hash_fold(10).eqNullSafe(0)
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's words and word pieces using a 32,000-entry vocabulary."""
    counter = PieceCounter(
        sentencepiece_to_wordpiece(tokenizer_file("piece_bpe_32k.model"))
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", counter.count().alias("counts")).select(
        "doc_id", "counts.*"
    )


def fit_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on the training split and return a column that scores ``text``."""
    return fit_quality_model(docs, labels.filter(~_is_held_out())).score()


def compute_benchmark_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Index ``docs`` in scratch space and measure their overlap with the benchmark."""
    index = PhraseIndex.build(docs, f"{create_scratch_folder(docs.sparkSession)}/index")
    return measure_contamination(index, items)


def training_recipe() -> MixtureRecipe:
    """Build a corpus-sized recipe by domain, language and uniform source, capped at two epochs."""
    levels = [
        MixtureLevel("domain", DOMAIN_WEIGHTS, values=_domain()),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source"),
    ]
    return MixtureRecipe(levels, max_epochs=2)


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Mixture budgets use this unit."""
    return coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")


def export_tokens(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write token files, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    spark = docs.sparkSession
    folder = output_folder(spark, out_dir, "token_files")
    encoder = DocumentEncoder(
        tokenizer_file("word_bpe_49k.json"), END_TOKEN_ID, by_word=True
    )
    write_token_files(docs, encoder, folder)
    stored = read_token_files(spark, folder)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def _domain() -> Column:
    curated = [
        when(col("source").isin(*names), domain) for domain, names in DOMAINS.items()
    ]
    return coalesce(*curated, lit("web"))


def _hash_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_held_out() -> Column:
    return _hash_fold(4).eqNullSafe(2)

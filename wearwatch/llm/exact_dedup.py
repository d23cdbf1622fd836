"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on content, so a passage shared by many documents splits into the same
chunks in all of them. Each distinct chunk is shuffled once, to verify byte for byte that its
identifier is unique. A document is then represented by its *recipe*, the ordered list of its chunk
identifiers, at about 1% of its size. Equal recipes imply equal texts, even when hashes collide.
All processing runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all

from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup, salted_join
from wearwatch.sources.scratch import staged

# A clause ends at the first sentence or line end after 32 characters, and has at most 256.
_CLAUSE_PATTERN = r"(?s).{1,32}+[^\n.!?。]{0,223}+.?"
_MEAN_CLAUSES_PER_CHUNK = 16
_MAX_CLAUSES_PER_CHUNK = 64


def explode_chunks(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``chunk``, with its ``position``. Empty text is one chunk.

    A chunk ends after each clause whose hash is divisible by 16, or else after 64 clauses.
    """
    other_cols = [name for name in df.columns if name != "text"]
    with_clauses = df.withColumn(
        "_clauses", regexp_extract_all("text", lit(_CLAUSE_PATTERN), 0)
    )
    is_boundary = f"pmod(xxhash64(clause), {_MEAN_CLAUSES_PER_CHUNK}) = 0 AND i + 1 < size(_clauses)"
    boundaries_expr = f"array_compact(transform(_clauses, (clause, i) -> IF({is_boundary}, i + 1, NULL)))"
    with_boundaries = with_columns(
        with_clauses,
        _cuts=f"concat(array(0), {boundaries_expr}, array(size(_clauses)))",
    )
    starts_expr = f"sequence(_cuts[i], greatest(stop - 1, 0), {_MAX_CLAUSES_PER_CHUNK})"
    chunk_expr = f"array_join(slice(_clauses, start + 1, least(stop - start, {_MAX_CLAUSES_PER_CHUNK})), '')"
    chunks_expr = (
        "flatten(transform(slice(_cuts, 2, size(_cuts)), "
        f"(stop, i) -> transform({starts_expr}, start -> {chunk_expr})))"
    )
    return with_boundaries.selectExpr(
        *other_cols, f"posexplode({chunks_expr}) AS (position, chunk)"
    )


def find_exact_duplicates(
    docs: DataFrame, text: Column | None = None, id_bits: int = 64
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) with identical text and mark one per group as kept.

    Pass an expression as ``text`` to compare normalised texts. Null text is treated as empty. The
    document with the largest id is kept; null ids sort first. Rows with the same id and text count
    as one document and are reported once. Other columns are ignored. ``id_bits`` is the width of
    the chunk hash and does not affect the result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = coalesce(col("text") if text is None else text, lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    chunks = explode_chunks(with_columns(texts, text_sha256="sha2(text, 256)"))
    chunks = with_columns(chunks, hash=f"shiftright(xxhash64(chunk), {64 - id_bits})")

    with_variants = lookup(
        chunks, _number_hash_collisions(chunks), ["hash", "chunk"], spread_by="doc_id"
    )
    # The SHA-256 digest is only used to distinguish different texts that share a doc_id.
    chunk_ids_expr = "sort_array(collect_set(struct(position, hash, coalesce(variant, 0L) AS variant)))"
    recipe_expr = (
        f"flatten(transform({chunk_ids_expr}, step -> array(step.hash, step.variant)))"
    )
    recipes = staged(
        aggregate(with_variants, ["doc_id", "text_sha256"], recipe=recipe_expr)
    )

    groups = aggregate(
        recipes, ["recipe"], keep_id="max(doc_id)", group_size="count(*)"
    )
    joined = salted_join(
        recipes, groups.filter("group_size > 1"), "recipe", spread_by="doc_id"
    )
    return joined.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "keep_id IS NULL OR doc_id <=> keep_id AS kept",
        "text_sha256",
    )


def _number_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks that share a hash, from 1. Non-colliding chunks are omitted."""
    distinct_chunks = chunks.select("hash", "chunk").distinct()
    colliding_hashes = staged(
        distinct_chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if colliding_hashes.isEmpty():
        return with_columns(distinct_chunks.limit(0), variant="0L")
    colliding_chunks = lookup(
        chunks, colliding_hashes, ["hash"], "left_semi", spread_by="doc_id"
    )
    variant_expr = "BIGINT(row_number() OVER (PARTITION BY hash ORDER BY chunk))"
    return staged(
        with_columns(
            colliding_chunks.select("hash", "chunk").distinct(), variant=variant_expr
        )
    )

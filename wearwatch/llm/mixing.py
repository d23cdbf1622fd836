"""Mix data sources to target weights using hierarchical token budget allocation.

The hierarchy has one level per column, such as domain, language and source. Each node splits its
budget among its children by weight. A child's allocation is capped at its capacity, and the
shortfall is redistributed to its siblings. Only a shortfall they cannot cover is redistributed to
the parent's siblings. Each leaf then samples from its shuffled epochs until its budget is met.

Everything runs in the JVM, and only token counts are shuffled. The documents are scanned twice:
once to count tokens and once to sample.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, row_number, when

from wearwatch.functions.literals import quote_identifier
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import join_on, lookup
from wearwatch.sources.scratch import staged


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the weights of its values relative to siblings.

    Each key in ``weights`` is either a column value or a tuple giving the full path from the top
    level to this one. Path keys take precedence. Null is treated as a regular value, and a weight
    of 0 excludes a branch. ``values`` derives the column if the documents do not have it.
    """

    column: str
    weights: Mapping[str | tuple | None, float] = field(default_factory=dict)
    default_weight: float = 1.0
    values: Column | None = None

    def __post_init__(self):
        if not all(
            0 <= weight < inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture configuration. ``total_tokens`` defaults to the input's total token count.

    Each leaf contributes at most ``max_epochs`` times its token count. If the combined capacity
    is below ``total_tokens``, the mixture is limited to that capacity.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0


def plan_budgets(docs: DataFrame, recipe: MixtureRecipe, n_tokens: Column) -> DataFrame:
    """Return one row per leaf with the level columns, ``n_docs``, ``tokens`` and ``budget``."""
    level_columns = [level.column for level in recipe.levels]
    leaves = _compute_leaf_budgets(
        docs.select(*_doc_size_columns(recipe, n_tokens)), recipe
    )
    return leaves.toDF(*level_columns, "n_docs", "tokens", "budget")


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe,
    n_tokens: Column,
    epoch: str | None = "epoch",
) -> DataFrame:
    """Sample the mixture from ``docs``, returning each row once per epoch it is sampled in.

    Each epoch reorders a leaf's documents by a hash of the seed, the epoch and ``doc_id``. The
    leaf takes the shortest prefix of whole documents that meets its budget, so it overshoots by
    less than one document. Rows in a leaf with the same id, including null, are sampled together.
    A null or negative ``n_tokens`` counts as 0, and a leaf with no tokens contributes no rows.

    All columns are preserved. Unless ``epoch`` is None, the zero-based epoch number is written to
    the column it names, replacing any existing column of that name.
    """
    keys = _keys(recipe)
    doc_sizes = staged(docs.select(*_doc_size_columns(recipe, n_tokens)))
    quotas = _compute_quotas(
        doc_sizes, _compute_leaf_budgets(doc_sizes, recipe), recipe
    )

    # Alias the input columns by position to avoid name collisions with internal columns.
    aliases = [f"carried_{i}" for i in range(len(docs.columns))]
    df = docs.select("*", *_doc_size_columns(recipe, n_tokens)).toDF(
        *aliases, *doc_sizes.columns
    )
    df = with_columns(
        _join_leaves(df, quotas, keys),
        times=f"INT(full_epochs) + IF({_sampling_key(recipe)} <= last_draw, 1, 0)",
    )
    sampled = with_columns(
        df.filter("times > 0"), epoch="explode(sequence(0, times - 1))"
    )
    output_names = {
        c: name for c, name in zip(aliases, docs.columns, strict=True) if name != epoch
    }
    output_names |= {"epoch": epoch} if epoch else {}
    return sampled.select(*output_names).toDF(*output_names.values())


def _keys(recipe: MixtureRecipe) -> list[str]:
    return [f"level_{depth}" for depth in range(len(recipe.levels))]


def _doc_size_columns(recipe: MixtureRecipe, n_tokens: Column) -> list[Column]:
    level_columns = [
        (
            col(quote_identifier(level.column))
            if level.values is None
            else level.values
        ).alias(key)
        for level, key in zip(recipe.levels, _keys(recipe), strict=True)
    ]
    return [
        *level_columns,
        col("doc_id"),
        greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens"),
    ]


def _sampling_key(recipe: MixtureRecipe) -> str:
    """Return the SQL expression for a document's sort key in its leaf's final, partial epoch."""
    return f"xxhash64({recipe.seed}, full_epochs, doc_id)"


def _join_leaves(df: DataFrame, leaves: DataFrame, keys: list[str]) -> DataFrame:
    return lookup(df, leaves, keys, "inner", spread_by="doc_id", null_safe=True)


def _level_weight(level: MixtureLevel, path: list[str]) -> Column:
    weight = lit(float(level.default_weight))
    for key, value in sorted(
        level.weights.items(), key=lambda pair: isinstance(pair[0], tuple)
    ):
        expected_values = (
            zip(path, key, strict=True) if isinstance(key, tuple) else [(path[-1], key)]
        )
        is_match = reduce(
            and_,
            [col(column).eqNullSafe(expected) for column, expected in expected_values],
        )
        weight = when(is_match, float(value)).otherwise(weight)
    return weight


def _compute_leaf_budgets(doc_sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    keys = _keys(recipe)
    weights = [
        _level_weight(level, keys[: i + 1]) for i, level in enumerate(recipe.levels)
    ]
    is_included = reduce(and_, [weight > 0 for weight in weights])
    capacity = when(is_included, floor(col("tokens") * recipe.max_epochs)).otherwise(0)
    leaves = aggregate(doc_sizes, keys, n_docs="count(*)", tokens="sum(n_tokens)")
    leaves = staged(leaves.withColumns({"root": lit("all"), "capacity": capacity}))

    total = "sum(tokens)" if recipe.total_tokens is None else int(recipe.total_tokens)
    nodes = aggregate(leaves, ["root"], budget=f"least({total}, sum(capacity))")
    for depth, weight in enumerate(weights):
        parent_keys = ["root", *keys[:depth]]
        child_key = keys[depth]
        children = aggregate(
            leaves.filter("capacity > 0"),
            [*parent_keys, child_key],
            capacity="sum(capacity)",
        ).withColumn("weight", weight)
        nodes = _allocate_child_budgets(
            join_on(children, nodes, parent_keys, "inner", null_safe=True),
            parent_keys,
            child_key,
        )
    return join_on(leaves, nodes.drop("root"), keys, null_safe=True).selectExpr(
        *keys, "n_docs", "tokens", "coalesce(budget, 0) AS budget"
    )


def _allocate_child_budgets(
    children: DataFrame, parent_keys: list[str], child_key: str
) -> DataFrame:
    """Replace the parent's ``budget`` on each child row with the child's integer token budget.

    Uses weighted water-filling: each child gets its weight times a common water level, capped at
    its capacity. Each child yields a candidate level by assuming that all siblings with a lower
    capacity-to-weight ratio are saturated. The true level is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    ratio_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), child_key
    )
    cumulative_window = ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    saturated_capacity = F.sum("capacity").over(sibling_window) - F.sum(
        "capacity"
    ).over(cumulative_window)
    water_level = (col("budget") - saturated_capacity) / F.sum("weight").over(
        cumulative_window
    )
    share = least("capacity", col("weight") * F.max("level").over(sibling_window))
    shares = children.withColumn("level", water_level).withColumn("share", share)

    floored_share = floor("share")
    unallocated = col("budget") - F.sum(floored_share).over(sibling_window)
    remainder_rank = row_number().over(
        sibling_window.orderBy((col("share") - floored_share).desc(), child_key)
    )
    budget = least(
        "capacity", floored_share + (remainder_rank <= unallocated).cast("long")
    )
    return shares.select(*parent_keys, child_key, budget.alias("budget"))


def _compute_quotas(
    doc_sizes: DataFrame, budgets: DataFrame, recipe: MixtureRecipe
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` count and partial-epoch cutoff key, ``last_draw``.

    To avoid sorting a whole leaf, token counts are aggregated into about sqrt(n_docs) buckets by
    sampling key, and only the bucket containing the cutoff is searched.
    """
    keys = _keys(recipe)
    leaves = staged(
        budgets.filter("budget > 0").selectExpr(
            *keys,
            "budget DIV tokens AS full_epochs",
            "budget % tokens AS wanted",
            "ceil(sqrt(n_docs)) AS n_buckets",
        )
    )
    hashed = with_columns(
        _join_leaves(doc_sizes, leaves, keys), draw=_sampling_key(recipe)
    )
    hashed = with_columns(hashed, bucket="floor(draw / pow(2, 64) * n_buckets)")
    cutoff_buckets = staged(_find_budget_cutoff(hashed, keys, "bucket"))
    candidates = _join_leaves(hashed.drop("wanted"), cutoff_buckets, [*keys, "bucket"])
    cutoffs = _find_budget_cutoff(candidates, keys, "draw").selectExpr(
        *keys, "draw AS last_draw"
    )
    return staged(
        join_on(leaves.select(*keys, "full_epochs"), cutoffs, keys, null_safe=True)
    )


def _find_budget_cutoff(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Find the ``order_by`` value at which each leaf's cumulative tokens reach ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from rows with that value.
    """
    totals = aggregate(df, [*keys, "wanted", order_by], n_tokens="sum(n_tokens)")
    running_total = (
        f"sum(n_tokens) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    remaining = with_columns(totals, wanted=f"wanted + n_tokens - {running_total}")
    return remaining.filter("wanted BETWEEN 1 AND n_tokens").select(
        *keys, order_by, "wanted"
    )

"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Each node
splits its budget among its children by weight, capped at each child's capacity. Excess budget is
redistributed to the child's siblings first, and to the parent's siblings only once those are at
capacity. Each leaf then samples its documents in epochs, each with its own seeded order, until its
budget is exhausted.

Ranking never shuffles document text: each cutoff is computed from token counts and then applied to
the documents as a filter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from casemart.llm.frames import (
    RANDOM_HASH_RANGE,
    pack_rows,
    seeded_random_hash,
    unpack_rows,
)
from casemart.operators.skew import join_lookup
from casemart.storage.scratch import materialize, materialize_result

UNKNOWN = "unknown"

_LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target data mix.

    ``domains`` maps each domain to its sources. Unlisted sources belong to :data:`UNKNOWN`, which
    also replaces a null language or source. Weights are relative to sibling nodes and default to 1;
    a weight of 0 excludes the node. ``total_tokens`` defaults to the corpus size. Each document is
    sampled at most ``max_epochs`` times.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = chain(*(level.values() for level in self.weights))
        if self.max_epochs < 1 or min([*weights, self.total_tokens or 0]) < 0:
            raise ValueError("a recipe needs an epoch, and no negative weight or total")

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weights for each hierarchy level, in top-down order."""
        return self.domain_weights, self.language_weights, self.source_weights

    def path(self) -> dict[str, Column]:
        """Return column expressions for a document's domain, language and source."""
        lang, source = (coalesce(name, lit(UNKNOWN)) for name in ("lang", "source"))
        domain_by_source = {
            name: domain for domain, names in self.domains.items() for name in names
        }
        return dict(
            zip(
                _LEVELS,
                (_lookup_or_default(source, domain_by_source, UNKNOWN), lang, source),
            )
        )


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count."""
    return regexp_count(text_col, lit(r"\S+"))


def mix_sources(
    documents_df: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    *,
    details: bool = False,
) -> DataFrame:
    """Sample documents according to :func:`plan_mix`, returning one row per occurrence in the mix.

    If ``details`` is set, adds or overwrites the ``domain``, ``epoch`` (zero-based) and ``n_tokens``
    columns. All other columns pass through. Empty input returns an empty DataFrame.
    """
    plan_df = plan_mix(documents_df, config, tokens).select(
        "leaf", "whole_epochs", "last_draw"
    )
    joined_df = join_lookup(
        pack_rows(documents_df, **_build_mix_columns(config, tokens)), plan_df, ["leaf"]
    )

    in_last_epoch = when(_last_epoch_sort_key(config) <= col("last_draw"), 1).otherwise(
        0
    )
    sampled_df = joined_df.withColumn(
        "uses", col("whole_epochs") + in_last_epoch
    ).where("uses > 0")
    exploded_df = sampled_df.withColumn(
        "epoch", explode(sequence(lit(0), col("uses") - 1))
    )
    detail_cols = ("domain", "epoch", "n_tokens") if details else ()
    return unpack_rows(exploded_df, **{name: col(name) for name in detail_cols})


def plan_mix(
    documents_df: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per leaf with its path, ``documents`` and ``tokens`` counts, and ``budget``.

    The budget is filled by ``whole_epochs`` full epochs plus a partial epoch up to the ``last_draw``
    cutoff. A document is included in full if its midpoint is within the budget, so a leaf deviates
    from its budget by at most half a document. Rows with the same ``doc_id`` and ``text`` always
    share a sort key and are sampled together. If the corpus can't supply the requested total, the
    budgets sum to less.

    ``tokens`` is the per-document token count and defaults to :func:`word_count`; null counts as 0.
    Zero-token documents are sampled like any other, but a leaf with no tokens gets no budget.
    """

    def build_plan() -> DataFrame:
        mix_cols = _build_mix_columns(config, tokens)
        sizes_df = documents_df.select(
            *(column.alias(name) for name, column in mix_cols.items())
        )
        sizes_df = materialize(sizes_df, "sizes")
        leaves_df = sizes_df.groupBy("leaf", *_LEVELS).agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
        budgets_df = _allocate_leaf_budgets(materialize(leaves_df, "leaves"), config)
        whole_epochs = expr("int(budget div greatest(tokens, 1))")
        budgets_df = materialize(
            budgets_df.withColumn("whole_epochs", whole_epochs), "budgets"
        )
        return budgets_df.join(
            _compute_last_epoch_cutoffs(sizes_df, budgets_df, config), "leaf", "left"
        )

    return materialize_result(documents_df.sparkSession, build_plan, "mix-plan")


def _build_mix_columns(config: MixConfig, tokens: Column | None) -> dict[str, Column]:
    path = config.path()
    token_count = word_count() if tokens is None else tokens
    return {
        **path,
        "leaf": xxhash64(*path.values()),
        "identity": xxhash64("doc_id", "text"),
        "n_tokens": greatest(token_count.cast("bigint"), lit(0)),
    }


def _lookup_or_default(key: Column, mapping: Mapping, default) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(item) for item in chain(*mapping.items())))
    return coalesce(map_col[key], lit(default))


def _allocate_leaf_budgets(leaves_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each leaf's ``budget`` by allocating the total top-down, one level at a time."""
    weights = [
        _lookup_or_default(col(level), level_weights, 1).cast("double")
        for level, level_weights in zip(_LEVELS, config.weights)
    ]
    capacity = when(least(*weights) > 0, col("tokens") * config.max_epochs)
    total = config.total_tokens
    if total is None:
        total = leaves_df.agg(zeroifnull(F.sum("tokens"))).first()[0]

    parents_df = None
    for depth, weight in enumerate(weights):
        join_keys = list(_LEVELS[:depth])
        path = list(_LEVELS[: depth + 1])
        nodes_df = (
            leaves_df.groupBy(*path)
            .agg(F.sum(capacity).alias("capacity"))
            .where("capacity > 0")
        )
        nodes_df = (
            nodes_df.join(parents_df, join_keys)
            if join_keys
            else nodes_df.withColumn("budget", lit(total))
        )
        parents_df = _allocate_child_budgets(
            nodes_df.withColumn("weight", weight), path
        )
    budgets_df = leaves_df.join(parents_df, list(_LEVELS), "left")
    return budgets_df.withColumn("budget", zeroifnull(F.round("budget")).cast("bigint"))


def _allocate_child_budgets(nodes_df: DataFrame, path: Sequence[str]) -> DataFrame:
    """Split the parent's ``budget`` by water-filling: each child gets min(weight * rate, capacity).

    Children saturate in ascending order of capacity / weight. Each child's candidate rate assumes
    that only the preceding children are saturated. Every candidate is a lower bound on the true
    rate and one is exact, so the maximum is used.
    """
    sibling_window = Window.partitionBy(*path[:-1])
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), path[-1])
    allocated = F.sum("capacity").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc(path[-1])
    )
    remaining_weight = F.sum("weight").over(desc_window)
    rates_df = nodes_df.withColumn(
        "rate", (col("budget") - zeroifnull(allocated)) / remaining_weight
    )
    budget = least("capacity", col("weight") * F.max("rate").over(sibling_window))
    return rates_df.select(*path, budget.alias("budget"))


def _last_epoch_sort_key(config: MixConfig) -> Column:
    """Return a document's sort key for the final, partial epoch. Full epochs need no ordering."""
    return seeded_random_hash(config.seed, "whole_epochs", "identity")


def _compute_last_epoch_cutoffs(
    sizes_df: DataFrame, budgets_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute ``last_draw``, the inclusive sort key cutoff for the partial epoch of each ``leaf``.

    A leaf's n documents are bucketed into sqrt(n) sort key ranges. Running totals identify the range
    containing the cutoff, and only that range is sorted. This avoids a window over all of a leaf's
    rows.
    """
    partial_epochs_df = budgets_df.where("budget > whole_epochs * tokens").selectExpr(
        "leaf",
        "whole_epochs",
        "budget - whole_epochs * tokens as wanted",
        f"{RANDOM_HASH_RANGE} div ceil(sqrt(documents)) as width",
    )
    keyed_df = join_lookup(sizes_df, partial_epochs_df, ["leaf"]).withColumn(
        "draw", _last_epoch_sort_key(config)
    )
    keyed_df = keyed_df.withColumn("low", col("draw") - col("draw") % col("width"))
    keyed_df = keyed_df.withColumn("range", xxhash64("leaf", "low"))

    def with_running_total(
        df: DataFrame, order_col: str, *extra_cols: str
    ) -> DataFrame:
        totals_df = df.groupBy("leaf", order_col, *extra_cols).agg(
            F.sum("n_tokens").alias("own")
        )
        running_total = F.sum("own").over(Window.partitionBy("leaf").orderBy(order_col))
        return totals_df.withColumn("before", running_total - col("own"))

    ranges_df = with_running_total(keyed_df, "low", "range", "wanted")
    cutoff_ranges_df = ranges_df.where("before < wanted and wanted <= before + own")
    cutoff_ranges_df = materialize(
        cutoff_ranges_df.selectExpr("range", "wanted - before as rest"), "ranges"
    )
    candidates_df = with_running_total(
        join_lookup(keyed_df, cutoff_ranges_df, ["range"]), "draw", "low", "rest"
    )
    cutoff = expr("max(if(2 * before + greatest(own, 1) <= 2 * rest, draw, low - 1))")
    return candidates_df.groupBy("leaf").agg(cutoff.alias("last_draw"))

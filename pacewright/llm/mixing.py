"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document is included twice. The remaining 0.4 is a
sample with a fixed word budget: each document gets an inclusion probability, is ranked by its
random odds divided by its inclusion odds, and is selected in rank order until the budget is met.

Only ids and sizes are sorted, and no step puts a whole source, or all sources, into one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm.columns import AliasedInput, document_key, row_hash_expr
from pacewright.llm.ranges import with_exclusive_cumsum
from pacewright.operators.frames import aggregate
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import materialize, materialize_with_metrics

_RANDOM_BITS = 52


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    keyed = sources.selectExpr(
        "source", "source IS NULL AS unnamed", "0 AS pool", "1 AS one"
    )
    indexed = with_exclusive_cumsum(keyed, "pool", ["unnamed", "source"], "one")
    weight = F.lit([float(weight) for weight in cycle])[
        F.col("total_before") % len(cycle)
    ]
    return indexed.select("source", weight.alias("weight"))


class DataMix:
    """The number of copies of each document in a data mix. Sizes are whitespace-separated words.

    The mix has ``scale`` times the word count of ``docs``, split by ``weights`` (source, weight).
    Each source is capped at ``max_copies`` times its size, and any shortfall is redistributed to
    the others by weight. A source misses its target by at most half of one of its documents.

    ``preference`` maps a document's size to its relative sampling probability. The default slightly
    favours longer texts, since fragments are least worth repeating. Sampling is deterministic: it
    depends only on ``seed`` and on each document's id, text and source, which also break ties.

    A null source is treated like any other. Sources without a positive weight are excluded, and a
    source with several weights uses the largest. Null and blank texts have size 0 and are dropped.
    Duplicate rows all count and are sampled together as one document. Long texts are never split or
    truncated. Input columns cannot collide with internal ones, regardless of name. Empty input
    gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        scale: float = 1.0,
        max_copies: int = 3,
        preference: Callable[[Column], Column] = F.log1p,
        seed: int = 0,
        id_column: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        if scale < 0 or max_copies < 1:
            raise ValueError(
                "the scale must not be negative, and at least one copy is needed"
            )
        self._id_column, self._source = id_column, source
        self._carried = AliasedInput(
            docs,
            document=document_key(id_column, text),
            pool=_null_safe_source_key(source),
            size=F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long"),
        )
        units = materialize(
            aggregate(
                self._carried.rows, ["pool", "document", "size"], "count(*) AS n_rows"
            )
        ).withColumn("words", F.col("size") * F.col("n_rows"))
        targets = Lookup(_compute_targets(units, weights, scale, max_copies))
        self._units = _sample_copies(
            targets.join(units, ["pool"], by="document"), preference, seed
        )

    def plan(self) -> DataFrame:
        """Return each row's ``size``, ``copies`` and words ``taken``, with its source's totals."""
        return self._units.withColumn(
            "row", F.explode(F.sequence(F.lit(1), "n_rows"))
        ).select(
            F.col("document.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            F.col("pool.source").alias(self._source),
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row, with all its columns, once per copy."""
        resampled = Lookup(
            self._units.filter("copies != 1").select("pool", "document", "copies")
        )
        rows = self._carried.rows
        with_copies = resampled.join(
            rows, ["pool", "document"], "left", by=row_hash_expr(rows)
        )
        copy = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
        return self._carried.restore(with_copies.withColumn("copy", copy))


def _null_safe_source_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source).alias("source"))


def _compute_targets(
    units: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole`` copies and a ``remainder`` in words."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    max_weights = aggregate(
        valid_weights.withColumn("pool", _null_safe_source_key("source")),
        ["pool"],
        "max(weight) AS weight",
    )
    sizes = aggregate(units, ["pool"], "sum(words) AS source_size")
    # All sources share one pool. Materialize its key, since a literal join key is constant-folded.
    weighted = sizes.join(max_weights, "pool", "left").withColumn("mix", F.lit(0))
    sources = Lookup(weighted, "nvl(sum(source_size), 0) AS size")
    demands = sources.rows.selectExpr(
        "pool AS source",
        "source_size",
        "mix AS pool",
        "double(coalesce(weight, 0)) AS weight",
        f"source_size * {max_copies} AS room",
        f"{float(scale * sources.measured['size'])}D AS supply",
    )
    full_copies_sql = "coalesce(floor(try_divide(share, source_size)), 0)"
    return _allocate_capped_shares(demands, "source").selectExpr(
        "source AS pool",
        "source_size",
        "share AS target",
        f"{full_copies_sql} AS whole",
        f"share - {full_copies_sql} * source_size AS remainder",
    )


def _sample_copies(
    units: DataFrame, preference: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Add ``copies``: the number of full copies, plus one if the document is sampled."""
    weight = F.greatest(preference(F.col("size")), F.lit(0.0)) * F.col("words")
    demands = units.withColumns(
        {"weight": weight, "room": F.col("words"), "supply": F.col("remainder")}
    )
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document"), 64 - _RANDOM_BITS)
    uniform = (bits + 0.5) / 2.0**_RANDOM_BITS
    inclusion_prob = F.try_divide("share", "words")
    rank = F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)
    ranked = _allocate_capped_shares(demands, "document").select(
        *units.columns, F.coalesce(rank, F.lit(float("inf"))).alias("rank")
    )
    ordered = with_exclusive_cumsum(
        ranked, "pool", ["rank", "document"], "words"
    ).selectExpr(
        "*", "if(rank < double('inf'), total_before + words <= remainder, NULL) AS fits"
    )
    remainder_docs = Lookup(
        _select_remainder_docs(ordered.filter("NOT fits")).withColumn(
            "closes", F.lit(True)
        )
    )
    flagged = remainder_docs.join(ordered, ["pool", "total_before"], "left", "document")
    is_sampled_sql = "if(fits IS FALSE, closes, fits) IS TRUE"
    return flagged.withColumn(
        "copies", F.expr(f"int(if(size = 0, 0, whole + int({is_sampled_sql})))")
    )


def _select_remainder_docs(over_budget: DataFrame) -> DataFrame:
    """Select the documents (pool, total_before) that fill each source's remaining word budget.

    The first document that does not fit would overshoot the budget. It is selected if that gets
    closer to the target than greedily adding the later documents that still fit, in rank order.
    """
    candidates = over_budget.selectExpr("pool", "total_before AS place", "words")
    cutoffs = gaps = Lookup(
        aggregate(
            over_budget,
            ["pool"],
            "max(remainder) - min(total_before) AS gap",
            "min(total_before) AS cut",
            "min(total_before + words) - max(remainder) AS overshoot",
        )
    )
    selected = candidates.limit(0)
    # Each iteration keeps the candidates that fit the gap individually and selects the longest
    # prefix that fits together, so every source with such a candidate makes progress.
    while True:
        eligible, metrics = materialize_with_metrics(
            gaps.narrowed("pool", "gap")
            .join(candidates, ["pool"], by="place")
            .filter("words <= gap"),
            "count(*) AS n",
        )
        if not metrics["n"]:
            break
        cumulative = with_exclusive_cumsum(eligible, "pool", ["place"], "words")
        prefix = materialize(cumulative.filter("total_before + words <= gap"))
        selected = selected.union(prefix.select(*candidates.columns))
        candidates = cumulative.filter("total_before + words > gap").select(
            *candidates.columns
        )
        gaps = Lookup(aggregate(prefix, ["pool"], "max(gap) - sum(words) AS gap"))

    filled = aggregate(selected, ["pool"], "sum(words) AS filled")
    fill_stats = cutoffs.rows.join(filled, "pool", "left")
    overshoot_pools = Lookup(fill_stats.filter("overshoot < gap - coalesce(filled, 0)"))
    greedy_docs = overshoot_pools.join(selected, ["pool"], "left", "place").filter(
        "cut IS NULL"
    )
    return greedy_docs.selectExpr("pool", "place AS total_before").union(
        overshoot_pools.rows.select("pool", "cut")
    )


def _allocate_capped_shares(demands: DataFrame, key_column: str) -> DataFrame:
    """Add ``share``: each ``pool``'s ``supply`` split by ``weight`` and capped at ``room`` per row.

    Uses water-filling: each iteration raises the pool's level (supply per unit of weight) so that
    the unsaturated rows absorb the remaining supply. This is Newton's method on a concave,
    piecewise linear sum, and is exact once no more rows reach their cap.
    """
    input_cols = demands.columns
    demands = demands.withColumn("brim", F.expr("try_divide(room, weight)"))
    with_level = demands.withColumn("level", F.lit(0.0))
    while True:
        remaining_sql = (
            "max(supply) - coalesce(sum(room) FILTER (WHERE brim <= level), 0)"
        )
        next_levels = aggregate(
            with_level,
            ["pool"],
            f"greatest(max(level), ({remaining_sql}) / sum(weight) FILTER (WHERE brim > level)) AS level",
            "min(brim) FILTER (WHERE brim > level) AS next_brim",
        )
        levels = Lookup(next_levels, "count_if(level > next_brim) AS n_overflowing")
        with_level = levels.narrowed("pool", "level").join(
            demands, ["pool"], by=key_column
        )
        if not levels.measured["n_overflowing"]:
            return with_level.selectExpr(
                *input_cols, "if(brim <= level, room, level * weight) AS share"
            )

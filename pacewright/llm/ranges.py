"""Key-ordered scans that stay parallel under key skew.

Rows are sorted into evenly sized range partitions, one per task. The state a sequential scan would
carry into each partition is computed separately, from a summary with one row per partition.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacewright.llm.batches import Columns, map_partitions
from pacewright.operators.frames import aggregate
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import materialize, stage


def with_exclusive_cumsum(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over the preceding rows of each non-null group."""
    partitioned_df = _range_partition_and_sort(df, group_col, *order_by)
    partition_keys = [group_col, "range_id"]
    totals_df = aggregate(partitioned_df, partition_keys, f"sum({value_col}) AS total")
    offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range_id")
    ) - F.col("total")
    offsets = Lookup(totals_df.select(*partition_keys, offset.alias("carried")))
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = partitioned_df.withColumn(
        "within", F.sum(value_col).over(window) - F.col(value_col)
    )
    joined_df = offsets.join(local_sums_df, partition_keys, by="within")
    return joined_df.selectExpr(*df.columns, "carried + within AS total_before")


def with_row_index(df: DataFrame, group_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the zero-based row index within each non-null group, sorted by ``order_by``.

    The input is evaluated once. Tied rows are distributed across partitions like any others.
    """
    row_id = F.monotonically_increasing_id()
    partitioned_df = stage(df.withColumn("serial", row_id)).repartitionByRange(
        group_col, *order_by, "serial"
    )
    sorted_df = partitioned_df.sortWithinPartitions(group_col, *order_by)
    numbered_df = stage(
        sorted_df.withColumns({"serial": row_id, "range_id": F.spark_partition_id()})
    )
    partition_keys = [group_col, "range_id"]
    n_preceding = f"sum(n) OVER (PARTITION BY {group_col} ORDER BY range_id) - n"
    sizes_df = aggregate(
        numbered_df, partition_keys, "count(*) AS n", "min(serial) AS first"
    )
    offsets = Lookup(
        sizes_df.selectExpr(*partition_keys, f"{n_preceding} - first AS shift")
    )
    joined_df = offsets.join(numbered_df, partition_keys, by="serial")
    return joined_df.selectExpr(*df.columns, "serial + shift AS position")


def prefix_join(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Sort-merge join ``probes`` (key, probe) to the distinct ``prefixes`` (key, rule).

    Returns each ``probe`` with the ``rules`` whose key is a prefix of its key, shortest first.

    The keys with a given prefix form an interval that starts at the prefix itself, and any two such
    intervals are nested or disjoint. A sweep in key order therefore needs only a stack of open
    intervals, whose depth is bounded by the key length. Neither side has to fit in memory.
    """
    events_df = prefixes.selectExpr("key", "rule", "false AS is_probe").unionByName(
        probes.selectExpr(
            "key", "probe", "true AS is_probe", "xxhash64(probe) AS spread"
        ),
        allowMissingColumns=True,
    )
    partitioned_df = _range_partition_and_sort(events_df, "key", "is_probe", "spread")
    initial_stacks = probes.sparkSession.sparkContext.broadcast(
        _find_open_prefixes(partitioned_df)
    )

    def match_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_range_id, stack = None, []
        for batch in batches:
            matches = []
            columns = (
                batch[name].to_pylist()
                for name in ("range_id", "key", "is_probe", "rule")
            )
            for range_id, key, is_probe, rule in zip(*columns, strict=True):
                if range_id != current_range_id:
                    current_range_id, stack = range_id, list(
                        initial_stacks.value.get(range_id, ())
                    )
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_probe:
                    matches.append([active_rule for _, active_rule in stack])
                else:
                    stack.append((key, rule))
            yield batch["probe"].filter(batch["is_probe"]), matches

    dtypes = dict(partitioned_df.dtypes)
    return map_partitions(
        partitioned_df,
        match_prefixes,
        f"probe {dtypes['probe']}, rules array<{dtypes['rule']}>",
    )


def _range_partition_and_sort(df: DataFrame, *order_by: str) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(partitioned_df.withColumn("range_id", F.spark_partition_id()))


def _find_open_prefixes(partitioned_df: DataFrame) -> dict[int, list[tuple]]:
    """Return each partition's initial stack: earlier rules whose key is a prefix of its first key."""
    rules_df = partitioned_df.filter("NOT is_probe").select("key", "rule")
    first_keys_df = aggregate(
        partitioned_df, ["range_id"], "min(struct(key, is_probe)) AS first"
    )
    max_prefix_length = F.least(
        F.expr("length(first.key) - if(first.is_probe, 0, 1)"),
        rules_df.selectExpr("coalesce(max(length(key)), 0)").scalar(),
    )
    candidates_df = (
        first_keys_df.withColumn("longest", max_prefix_length)
        .filter("longest >= 0")
        .selectExpr("range_id", "first.key", "explode(sequence(0, longest)) AS size")
        .selectExpr("range_id", "left(key, size) AS key")
    )
    stacks = defaultdict(list)
    matches = (
        Lookup(candidates_df).join(rules_df, ["key"], by="key").toArrow().to_pylist()
    )
    for row in sorted(matches, key=lambda row: len(row["key"])):
        stacks[row["range_id"]].append((row["key"], row["rule"]))
    return dict(stacks)

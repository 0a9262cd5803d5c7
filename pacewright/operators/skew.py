"""Skew-tolerant joins of large fact tables to per-arm or per-campaign lookup tables.

Adaptive query execution alone is not enough here. It detects that a derived lookup is small only
after the log has been shuffled, and it splits a skewed partition only if the other side is a plain
shuffle.
"""

from collections.abc import Sequence
from copy import copy
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pacewright.operators.frames import aggregate
from pacewright.sources.folders import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.pacewright.maxBroadcastBytes"
SHARD_ROWS_SETTING = "spark.pacewright.rowsPerShard"

_DEFAULT_BROADCAST_BYTES = 128 * 2**20
_DEFAULT_SHARD_ROWS = 250_000
_MAX_HOT_KEYS = 1_000_000
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 48
_ROW_ID_EXPR = "monotonically_increasing_id()"


class KeySharder:
    """Salts hot keys, splitting each into numbered shards of bounded size.

    Only a hash and a shard count are broadcast, for at most the million most frequent keys. No
    other key can hold more than a millionth of the rows. Keys are identified by hash, which also
    handles null keys; a hash collision only gives the keys more shards than they need.

    ``facts`` may be pre-aggregated counts, if ``size`` is the aggregate for a key's row count.
    """

    def __init__(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        rows_per_shard: int | None = None,
        *,
        size: str = "count(*)",
    ):
        self.keys = [*keys, "shard"]
        self._key_hash = F.xxhash64(*keys)
        shard_counts = aggregate(
            facts.withColumn("key_hash", self._key_hash),
            ["key_hash"],
            f"ceil({size} / {rows_per_shard or shard_rows(facts)}) AS n_shards",
        )
        hot_keys = (
            shard_counts.filter("n_shards > 1")
            .orderBy(F.desc("n_shards"))
            .limit(_MAX_HOT_KEYS)
        )
        self._hot = F.broadcast(materialize(hot_keys))

    def deal(self, facts: DataFrame, by: str = _ROW_ID_EXPR) -> DataFrame:
        """Assign each row to one ``shard`` of its key by hashing ``by``.

        Unless ``by`` names a unique column, rows are salted by position, which also distributes
        exact duplicates. They must then be read from files, so that positions are deterministic
        across task retries.
        """
        return self._with_shard(facts, f"pmod(xxhash64({by}), coalesce(n_shards, 1))")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row to every ``shard`` of its key."""
        return self._with_shard(
            lookup, "explode(sequence(0L, coalesce(n_shards, 1) - 1))"
        )

    def _with_shard(self, rows: DataFrame, shard_expr: str) -> DataFrame:
        with_shard_counts = rows.withColumn("key_hash", self._key_hash).join(
            self._hot, "key_hash", "left"
        )
        return with_shard_counts.selectExpr(*rows.columns, f"{shard_expr} AS shard")


class Lookup:
    """A materialized lookup table that chooses a join strategy from its estimated size.

    Within the size limit it is broadcast, so the other side is not shuffled. Above the limit, hot
    keys are salted. Extra ``metrics`` are computed along with the size and stored in ``measured``.
    """

    def __init__(self, rows: DataFrame, *metrics: str):
        self.rows, self.measured = materialize_with_metrics(
            rows, _total_bytes_expr(rows), *metrics
        )

    def join(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        by: str = _ROW_ID_EXPR,
    ) -> DataFrame:
        """Join ``facts`` to this table. For ``by``, see :meth:`KeySharder.deal`."""
        facts, rows, keys = self.balanced_with(facts, keys, by)
        return facts.join(rows, keys, how).drop("shard")

    def attach(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Perform a left :meth:`join` for ``facts`` that are cheaper to rescan than to shuffle.

        Above the size limit, lookup rows for the hottest keys are still broadcast, so their facts
        are not shuffled. The remaining facts are shuffled into partitions of about one shard each.
        """
        max_bytes = _get_int_conf(
            facts, BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES
        )
        if self.measured["bytes"] <= max_bytes:
            return self.join(facts, keys, "left")
        keys = list(keys)
        key_counts = aggregate(facts, keys, "count(*) AS n_facts")
        counted_lookup = materialize(key_counts.join(self.rows, keys, "left"))
        # Halve the limit because hot keys are broadcast twice: for the inner and the anti join.
        max_cold_count, n_shuffled = _estimate_broadcast_overflow(
            counted_lookup, max_bytes // 2
        )
        hot_lookup = counted_lookup.filter(f"n_facts > {max_cold_count}").drop(
            "n_facts"
        )
        hot_lookup = F.broadcast(
            hot_lookup.withColumnsRenamed({key: f"busy_{key}" for key in keys})
        )
        is_hot = F.expr(" AND ".join(f"{key} <=> busy_{key}" for key in keys))

        cold_facts = facts.join(hot_lookup, is_hot, "left_anti")
        cold_lookup = counted_lookup.filter(f"n_facts <= {max_cold_count}").drop(
            "n_facts"
        )
        if max_cold_count > shard_rows(facts):
            sharder = KeySharder(cold_facts, keys)
            cold_facts, cold_lookup, keys = (
                sharder.deal(cold_facts),
                sharder.replicate(cold_lookup),
                sharder.keys,
            )
        cold_lookup = spread(cold_lookup, keys, n_shuffled).hint("merge")
        cold_joined = (
            spread(cold_facts, keys, n_shuffled)
            .join(cold_lookup, keys, "left")
            .drop("shard")
        )
        return cold_joined.union(
            facts.join(hot_lookup, is_hot).select(*cold_joined.columns)
        )

    def balanced_with(
        self, facts: DataFrame, keys: Sequence[str], by: str = _ROW_ID_EXPR
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the facts, lookup rows and join keys, prepared for a broadcast or salted join."""
        max_bytes = _get_int_conf(
            facts, BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES
        )
        if self.measured["bytes"] <= max_bytes:
            return facts, F.broadcast(self.rows), list(keys)
        sharder = KeySharder(facts, keys)
        return (
            sharder.deal(facts, by),
            sharder.replicate(self.rows).hint("merge"),
            sharder.keys,
        )

    def narrowed(self, *expressions: str, where: str = "true") -> "Lookup":
        """Return a filtered projection that reuses this lookup's size estimate.

        The projection must not widen the rows, so that the estimate remains an upper bound.
        """
        projected = copy(self)
        projected.rows = self.rows.filter(where).selectExpr(*expressions)
        return projected


def shard_rows(rows: DataFrame) -> int:
    """Return the target number of rows of one key per task."""
    return _get_int_conf(rows, SHARD_ROWS_SETTING, _DEFAULT_SHARD_ROWS)


def spread(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` so that ``n_rows`` rows yield about one shard per partition.

    By default, Spark is capped at the session's shuffle partition count and coalesces partitions by
    compressed size, which is a poor estimate of the memory a sort needs. That default is sufficient
    for up to one shard per core.
    """
    n_partitions = ceil(n_rows / shard_rows(rows))
    if n_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(n_partitions, *keys)


def _estimate_broadcast_overflow(
    counted_lookup: DataFrame, budget_bytes: int
) -> tuple[int, int]:
    """Return the largest ``n_facts`` and the total row count of the keys too large to broadcast.

    The hottest keys fill ``budget_bytes`` first. Keys are grouped into log-scale buckets by
    ``n_facts``, so at most a few hundred rows are collected.
    """
    buckets = aggregate(
        counted_lookup.selectExpr("*", "int(4 * log2(n_facts)) AS traffic"),
        ["traffic"],
        _total_bytes_expr(counted_lookup),
        "max(n_facts) AS most",
        "sum(n_facts + 1) AS n_rows",
    )
    remaining = sorted(buckets.collect())
    while remaining and remaining[-1].bytes <= budget_bytes:
        budget_bytes -= remaining.pop().bytes
    return max((bucket.most for bucket in remaining), default=0), sum(
        bucket.n_rows for bucket in remaining
    )


def _total_bytes_expr(rows: DataFrame) -> str:
    field_sizes = [
        _value_bytes_expr(field.name, field.dataType) for field in rows.schema
    ]
    return f"coalesce(sum({_BYTES_PER_ROW} + {' + '.join(field_sizes)}), 0) AS bytes"


def _value_bytes_expr(value_expr: str, data_type: DataType) -> str:
    payload_sizes = []
    if isinstance(data_type, StringType | BinaryType):
        payload_sizes = [f"octet_length({value_expr})"]
    elif isinstance(data_type, StructType):
        payload_sizes = [
            _value_bytes_expr(f"{value_expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        payload_sizes = [
            f"aggregate({value_expr}, 0L, (n, x) -> n + {_value_bytes_expr('x', data_type.elementType)})"
        ]
    return " + ".join(
        [f"{_BYTES_PER_FIELD}L", *(f"coalesce({size}, 0)" for size in payload_sizes)]
    )


def _get_int_conf(rows: DataFrame, name: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(name, str(default)))

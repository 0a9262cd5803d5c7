"""Detect faults in chat logs and repair their structure with minimum-cost edits.

Spark sorts the turns, flags their faults and applies the edits. The search itself, in
:mod:`pacewright.llm.edit_search`, only sees a two-character encoding of each turn, not the text.

A typical conversation is collected into one row after a single shuffle. An oversized conversation
of n turns is split into about sqrt(n) blocks, and the same checkpointed search is distributed
across tasks: each block computes a state-to-state cost table, the tables are combined into a
checkpoint after every block, and each block is then solved independently. Both paths produce the
same edits.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import accumulate, batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewright.llm import edit_search
from pacewright.llm.batches import Columns, map_partitions, make_scalar_udf
from pacewright.llm.edit_search import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    STATES,
    TRUNCATED,
    DEFAULT_EDIT_COSTS,
    Costs,
    EditCosts,
)
from pacewright.llm.ranges import with_row_index
from pacewright.operators.frames import aggregate
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import stage

MAX_COLLECTED_BYTES = 2**20

_BYTES_PER_TURN = 64
_MAX_CACHED_SHAPE_LENGTH = 64
_BLOCK_KEYS = ["conversation", "block"]
_SOLUTION_SCHEMA = "audit string, cost long, kept array<struct<edit: string, source: int, role: string>>"

_TURN_SHAPE_SQL = rf"""concat(
    if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?'),
    CASE WHEN NOT text RLIKE r'\S' THEN '{BLANK}'
         WHEN repeated THEN '{DUPLICATE}'
         WHEN right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1) IN ('.', '!', '?')
             THEN '{SOUND}'
         ELSE '{TRUNCATED}'
    END) AS shape"""


class ConversationRepair:
    """Repair conversations at minimum cost so their roles match ``(system? (user assistant)+)?``.

    Roles are compared by their first letter. A turn is *blank* if it contains only ASCII
    whitespace, otherwise a *duplicate* if the same role and text appeared earlier, otherwise
    *truncated* unless it ends in ``.``, ``!`` or ``?``.

    By default, keeping a turn is free, changing its role or inserting an empty turn costs 3, and
    deleting a turn costs 4. Blank and duplicate turns are always deleted, and retaining a truncated
    turn adds 3. Ties are broken by the ASCII order of the edit codes. Pass ``prices`` to override
    the costs: for example, a high insertion cost favours deleting turns over inserting empty ones.

    Turns are sorted by turn number (nulls first), then by role and text. A null role or text is
    treated as empty, and a null id is treated like any other id. A repeated row counts as a
    duplicate. Texts are checked and returned in full. Other columns are ignored regardless of their
    names, and empty input produces empty output. Conversations larger than ``gathered_bytes`` are
    split across tasks, which does not affect the results.
    """

    def __init__(
        self,
        turns: DataFrame,
        *,
        prices: EditCosts = DEFAULT_EDIT_COSTS,
        gathered_bytes: int = MAX_COLLECTED_BYTES,
        id_column: str = "conv_id",
        turn: str = "turn",
        role: str = "role",
        text: str = "text",
    ):
        prices.check()
        # Wrap the id in a struct to make joins on it null-safe.
        rows = turns.select(
            F.struct(F.col(id_column).alias("id")),
            F.col(turn).cast("long"),
            *(F.coalesce(name, F.lit("")) for name in (role, text)),
        ).toDF("conversation", "turn", "role", "text")
        size_expr = (
            f"sum(octet_length(role) + octet_length(text) + {_BYTES_PER_TURN}L) AS size"
        )
        sizes = aggregate(rows, ["conversation"], size_expr, "count(*) AS n_turns")
        oversized = Lookup(
            sizes.filter(f"size > {gathered_bytes}").drop("size"), "count(*) AS n"
        )
        self._id = F.col("conversation.id").alias(id_column)
        if not oversized.measured["n"]:
            self._parts = [_CollectedConversations(rows, prices)]
            return
        routed = oversized.join(rows, ["conversation"], "left", by="turn, text")
        self._parts = [
            _CollectedConversations(routed.filter("n_turns IS NULL"), prices),
            _BlockedConversations(routed.filter("n_turns IS NOT NULL"), prices),
        ]

    def turns(self) -> DataFrame:
        """Return the repaired turns: id, zero-based ``turn``, ``role`` and ``text``.

        ``edit`` is K for a kept turn, R for a role change and I for an inserted turn. Inserted
        turns have empty text and a null ``original_turn``.
        """
        repaired = reduce(DataFrame.unionByName, (part.turns() for part in self._parts))
        return repaired.select(
            self._id, "turn", "role", "text", "edit", "original_turn"
        )

    def report(self, expected_ids: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation with its fault counts and the edits applied.

        ``gaps`` counts missing turn numbers between the first and last turn. ``blank``,
        ``duplicate`` and ``truncated`` count the turns with each fault, and ``illegal`` counts
        invalid role transitions between adjacent turns. ``audit`` lists the edit codes, ``cost`` is
        their total cost, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

        ``expected_ids`` is a single-column DataFrame. Ids with no turns are reported as empty
        conversations.
        """
        summaries = reduce(
            DataFrame.unionByName, (part.summary() for part in self._parts)
        )
        if expected_ids is not None:
            ids = (
                expected_ids.toDF("id")
                .selectExpr("struct(id) AS conversation")
                .distinct()
            )
            summaries = summaries.join(ids, "conversation", "full")
        defaults = {
            "shape": "",
            "audit": "",
            "cost": 0,
            "digest": hashlib.sha256().hexdigest(),
        }
        span_expr = "cast(last_turn AS decimal(20)) - first_turn + 1"
        fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        valid_transitions_expr = "regexp_count(shape, 's.(?=u)|u.(?=a)|a.(?=u)')"
        metric_exprs = (
            f"try_cast(coalesce({span_expr} - n_numbers, 0) AS bigint) AS gaps",
            *(
                f"bigint(regexp_count(shape, '{code}')) AS {name}"
                for name, code in fault_codes.items()
            ),
            f"greatest(length(shape) div 2 - 1, 0) - {valid_transitions_expr} AS illegal",
            "cost",
            "audit",
            "digest AS repaired_sha256",
        )
        return summaries.fillna(defaults).select(self._id, *map(F.expr, metric_exprs))


class _CollectedConversations:
    """Repair conversations that are small enough to be collected into one row each."""

    def __init__(self, rows: DataFrame, prices: EditCosts):
        occurrence_expr = (
            "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn)"
        )
        flagged = rows.repartition("conversation").selectExpr(
            "*", f"{occurrence_expr} > 1 AS repeated"
        )
        collected = aggregate(
            flagged.selectExpr("*", _TURN_SHAPE_SQL),
            ["conversation"],
            "sort_array(collect_list(struct(turn, role, text, repeated, shape))) AS turns",
        ).selectExpr("*", "array_join(turns.shape, '') AS shape")
        repaired_expr = """transform(kept, step -> struct(
            coalesce(step.role, get(turns, step.source).role) AS role,
            coalesce(get(turns, step.source).text, '') AS text,
            step.edit,
            get(turns, step.source).turn AS original_turn))"""
        solved = _with_udf_results(
            collected, partial(_solve_conversation, prices), _SOLUTION_SCHEMA, "shape"
        )
        self._rows = solved.selectExpr("*", f"{repaired_expr} AS repaired")

    def turns(self) -> DataFrame:
        exploded = self._rows.selectExpr(
            "conversation", "posexplode(repaired) AS (place, one)"
        )
        return exploded.selectExpr("conversation", "bigint(place) AS turn", "one.*")

    def summary(self) -> DataFrame:
        lines_expr = "transform(repaired, one -> concat(one.role, ':', one.text))"
        return self._rows.selectExpr(
            "conversation",
            "shape",
            "audit",
            "cost",
            "array_min(turns.turn) AS first_turn",
            "array_max(turns.turn) AS last_turn",
            "bigint(size(array_distinct(array_compact(turns.turn)))) AS n_numbers",
            rf"sha2(array_join({lines_expr}, '\n'), 256) AS digest",
        )


class _BlockedConversations:
    """Repair conversations of any size by grouping shapes into blocks, with one text per row."""

    def __init__(self, rows: DataFrame, prices: EditCosts):
        self._ordered = with_row_index(rows, "conversation", ["turn", "role", "text"])
        first_occurrences = aggregate(
            self._ordered.selectExpr("*", "unhex(sha2(text, 256)) AS digest"),
            ["conversation", "role", "digest"],
            "min(position) AS position",
        ).selectExpr("conversation", "position", "false AS repeated")
        flagged = self._ordered.join(
            first_occurrences.hint("merge"), ["conversation", "position"], "left"
        )
        encoded = flagged.fillna({"repeated": True}).selectExpr(
            "*", "position div ceil(sqrt(n_turns)) AS block", _TURN_SHAPE_SQL
        )
        end_marker_expr = f"if(bool_or(position = n_turns - 1), '{END}', '')"
        shape_expr = f"concat({_concat_ordered('position', 'shape')}, {end_marker_expr}) AS shape"
        blocks = aggregate(encoded, _BLOCK_KEYS, "min(position) AS start", shape_expr)
        self._blocks = stage(_solve_blocks(stage(blocks), prices))

    def turns(self) -> DataFrame:
        running_total_expr = (
            "sum(size(kept)) OVER (PARTITION BY conversation ORDER BY block)"
        )
        offsets = self._blocks.selectExpr(
            *_BLOCK_KEYS, f"{running_total_expr} - size(kept) AS first"
        )
        steps = (
            self._blocks.join(offsets, _BLOCK_KEYS)
            .selectExpr("*", "posexplode(kept) AS (place, step)")
            .selectExpr(
                "conversation",
                "step",
                "first + place AS number",
                "start + step.source AS position",
            )
        )
        retained_turns = steps.join(
            self._ordered.hint("merge"), ["conversation", "position"]
        )
        inserted_turns = steps.filter("position IS NULL")
        return retained_turns.unionByName(
            inserted_turns, allowMissingColumns=True
        ).selectExpr(
            "conversation",
            "number AS turn",
            "coalesce(step.role, role) AS role",
            "coalesce(text, '') AS text",
            "step.edit",
            "turn AS original_turn",
        )

    def summary(self) -> DataFrame:
        edits = aggregate(
            self._blocks,
            ["conversation"],
            f"replace({_concat_ordered('block', 'shape')}, '{END}') AS shape",
            f"{_concat_ordered('block', 'audit')} AS audit",
            "sum(cost) AS cost",
        )
        turn_stats = aggregate(
            self._ordered,
            ["conversation"],
            "min(turn) AS first_turn",
            "max(turn) AS last_turn",
            "count(DISTINCT turn) AS n_numbers",
        )
        digests = _compute_streaming_digests(self.turns())
        return edits.join(turn_stats, "conversation").join(
            digests, "conversation", "left"
        )


def _solve_blocks(blocks: DataFrame, prices: EditCosts) -> DataFrame:
    """Add each block's edits. Only small per-block summaries are grouped by conversation."""
    cost_table_fn = partial(_compute_cost_table, prices)
    exit_states_fn = partial(_compute_exit_states, prices)
    cost_tables = _with_udf_results(
        blocks, cost_table_fn, "summary array<array<double>>", "shape"
    )
    blocks = stage(
        blocks.join(
            _scan_block_summaries(
                cost_tables, _compute_cost_checkpoints, "after", "array<double>"
            ),
            _BLOCK_KEYS,
        )
    )
    exit_states = _with_udf_results(
        blocks, exit_states_fn, "summary array<int>", "shape", "after"
    )
    with_entry_states = blocks.join(
        _scan_block_summaries(exit_states, _compute_entry_states, "state", "int"),
        _BLOCK_KEYS,
    )
    return _with_udf_results(
        with_entry_states,
        partial(_solve, prices),
        _SOLUTION_SCHEMA,
        "shape",
        "state",
        "after",
    )


def _scan_block_summaries(
    blocks: DataFrame, scan_fn: Callable, output_column: str, data_type: str
) -> DataFrame:
    """Apply ``scan_fn`` to each conversation's ordered summaries, returning one value per block."""
    summaries_expr = (
        "sort_array(collect_list(struct(block, summary))).summary AS summaries"
    )
    scanned = _with_udf_results(
        aggregate(blocks, ["conversation"], summaries_expr),
        scan_fn,
        f"links array<{data_type}>",
        "summaries",
    )
    return scanned.selectExpr(
        "conversation", f"posexplode(links) AS (block, {output_column})"
    )


def _compute_cost_table(prices: EditCosts, shape: str) -> tuple[list[Costs]]:
    """Return the block's minimum costs, indexed by exit state and then by entry state."""
    terminal_costs = (
        [0 if state == exit_state else float("inf") for state in STATES]
        for exit_state in STATES
    )
    return (
        [
            edit_search.compute_costs_to_go(shape, after, prices)
            for after in terminal_costs
        ],
    )


def _compute_cost_checkpoints(tables: Sequence[Sequence[Costs]]) -> tuple[list[Costs]]:
    def step_backward(after: Costs, table: Sequence[Costs]) -> Costs:
        return [
            min(table[exit_state][state] + after[exit_state] for exit_state in STATES)
            for state in STATES
        ]

    return (
        list(
            accumulate(
                reversed(tables[1:]), step_backward, initial=edit_search.ZERO_COSTS
            )
        )[::-1],
    )


def _compute_exit_states(
    prices: EditCosts, shape: str, after: Costs
) -> tuple[list[int]]:
    edit_paths = (
        edit_search.find_min_cost_edits(shape, state, after, prices) for state in STATES
    )
    return ([[*path][-1].state for path in edit_paths],)


def _compute_entry_states(exits: Sequence[Sequence[int]]) -> tuple[list[int]]:
    return (
        list(
            accumulate(
                exits[:-1],
                lambda state, block_exits: block_exits[state],
                initial=edit_search.START,
            )
        ),
    )


def _solve(
    prices: EditCosts, shape: str, *bounds: int | Costs
) -> tuple[str, int, list[tuple]]:
    """Find the minimum-cost edits and return them as the fields of ``_SOLUTION_SCHEMA``.

    In each ``kept`` entry, ``source`` is the index of the original turn, or null for an insertion.
    """
    edit_codes = []
    cost = 0
    output_turns = []
    source_index = 0
    for edit in edit_search.find_min_cost_edits(shape, *bounds, prices=prices):
        edit_codes.append(edit.letter)
        cost += edit.cost
        if edit.letter in ("I", "K", "R"):
            output_turns.append(
                (edit.letter, None if edit.letter == "I" else source_index, edit.role)
            )
        source_index += edit.letter != "I"
    return "".join(edit_codes), cost, output_turns


_solve_cached = lru_cache(2**14)(_solve)


def _solve_conversation(prices: EditCosts, shape: str) -> tuple[str, int, list[tuple]]:
    """Solve a whole conversation. Short ones are cached because they have few distinct shapes."""
    solve = _solve if len(shape) > _MAX_CACHED_SHAPE_LENGTH else _solve_cached
    return solve(prices, shape + END)


def _with_udf_results(
    rows: DataFrame, function: Callable, schema: str, *columns: str
) -> DataFrame:
    results = make_scalar_udf(rows.sparkSession, function, schema)(*columns)
    return rows.withColumn("results", results).select(*rows.columns, "results.*")


def _concat_ordered(order_by: str, text: str) -> str:
    return (
        f"array_join(sort_array(collect_list(struct({order_by}, {text}))).{text}, '')"
    )


def _compute_streaming_digests(turns: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of each conversation.

    SHA-256 is sequential, so a single task streams a conversation's lines without buffering them.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str]]:
        for conversation, conversation_rows in groupby(
            iter_rows(batches), lambda row: row["conversation"]
        ):
            digest = hashlib.sha256()
            for row in conversation_rows:
                digest.update(row["line"])
            yield conversation, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*rows, strict=True))
            for rows in batched(iter_digests(batches), 1024)
        )

    line_expr = r"binary(concat(if(turn = 0, '', '\n'), role, ':', text)) AS line"
    partitioned = turns.selectExpr("conversation", "turn", line_expr).repartition(
        "conversation"
    )
    schema = f"conversation {dict(turns.dtypes)['conversation']}, digest string"
    return map_partitions(
        partitioned.sortWithinPartitions("conversation", "turn"), hash_partition, schema
    )

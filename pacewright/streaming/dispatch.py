"""Make send decisions for streaming candidates using point-in-time models and prices."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter

from pacewright.functions.clock import (
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    TICK_SECONDS,
    floor_to_multiple,
    format_timestamp,
    timestamp_to_seconds,
    add_seconds,
    floor_to_tick,
)
from pacewright.operators.frames import (
    aggregate,
    agg_exprs,
    create_local_df,
    in_predicate,
)
from pacewright.operators.pacing import PACING_KEY
from pacewright.operators.scoring import (
    build_arm_menus,
    select_best_arms,
    deduplicate_arms,
)
from pacewright.operators.skew import Lookup
from pacewright.operators.timeline import last_at_or_before
from pacewright.session import run_together
from pacewright.sources.folders import Folder, materialize, materialize_with_metrics
from pacewright.sources.partitioned import Journal
from pacewright.sources.tables import SCHEMAS
from pacewright.streaming.sink import build_foreach_batch_writer
from pacewright.streaming.terms import (
    StoredStateProvider,
    ServingState,
    StreamingStateProvider,
)

_DECISION_SCHEMA = (
    "decision string, template_id string, score double, priority double, model_ts string, "
    "price_ts string"
)
_INTERVAL_SCHEMA = "tick string, since string, until string, model_ts string, price_ts string, menu int"
_USER_TIME_KEY = ["user_id", "queued_at"]

# Special partition values in the decision log, which is otherwise partitioned by day.
_OPEN, _UNDATED = "open", "undated"


class Dispatcher:
    """Evaluates each candidate against the state as of its queue time and logs the decision.

    That state is the latest catalog version and model snapshot, plus the latest prices that were at
    least one tick old, since a tick's reports have that long to arrive. The ``decision`` is

    - ``unscored`` if there is no queue time, valid feature or listed arm;
    - ``ineligible`` if there is no user, positive score or price with remaining budget;
    - ``send`` for a user's best offer at that queue time, and ``outranked`` for the others.

    ``state_provider`` is queried once the contents of a micro-batch are fixed. If
    ``max_price_ticks`` is set, prices more than that many ticks before the candidate's tick are
    treated as missing.

    More candidates may still arrive for the latest queue time, so its decisions are logged as
    *open* and re-evaluated with the next micro-batch. All other decisions are final, so a
    late-arriving candidate never displaces a sent offer.
    """

    def __init__(
        self,
        state_provider: StoredStateProvider | StreamingStateProvider,
        folder: Folder,
        max_price_ticks: int = 0,
    ):
        if max_price_ticks < 0:
            raise ValueError(f"cannot use prices for {max_price_ticks} ticks")
        schema = f"{SCHEMAS['live_candidates']}, {_DECISION_SCHEMA}, ds string"
        self._log = Journal(folder / "decisions", schema, "ds")
        self._decided = folder / "decided_batches"
        self._terms = state_provider
        self._folder = folder
        self._price_seconds = max_price_ticks * TICK_SECONDS

    def query(self, candidates_df: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            candidates_df, self._folder, "live_allocation", self._take_candidates
        )

    def decisions(self) -> DataFrame:
        """Return the full decision log, with one decision per candidate."""
        return self.final_decisions().unionByName(self.open_decisions()).drop("feature")

    def final_decisions(self) -> DataFrame:
        """Return the final decisions, which are safe for a sender to act on."""
        logged_df = self._log.read({*self._log.partitions()} - {_OPEN})
        return logged_df.filter(f"bigint(load) <= {self._last_batch()}").drop(
            "ds", "load"
        )

    def open_decisions(self) -> DataFrame:
        """Return the provisional decisions for the latest queue time."""
        return self._log.read_load([_OPEN], self._last_batch()).drop("ds", "load")

    def _last_batch(self) -> int:
        return max(map(int, self._decided.names()), default=-1)

    def _take_candidates(self, batch_df: DataFrame, batch_id: int) -> None:
        if (self._decided / str(batch_id)).exists():
            # Committed before a restart. The state may have changed since, but the log must not.
            return
        candidates_df, metrics = self._with_waiting(batch_df)
        with self._terms.during(metrics["since"], metrics["now"]) as serving_state:
            self._log.add(
                self._decide(candidates_df, metrics, serving_state, batch_id),
                batch_id,
                cluster=False,
            )
            self._decided.mark(str(batch_id))

    def _with_waiting(self, batch_df: DataFrame) -> tuple[DataFrame, Row]:
        """Union a micro-batch with the open candidates and return it with time range metrics."""
        open_df = self.open_decisions().select(*batch_df.columns)
        watermark_sql = _timestamp_literal(
            open_df.selectExpr("string(max(queued_at))").first()[0]
        )
        seconds_sql = timestamp_to_seconds("queued_at")
        tick_sql = floor_to_multiple(seconds_sql, TICK_SECONDS)
        previous_tick_sql = format_timestamp(f"(min({tick_sql}) - {TICK_SECONDS})")
        return materialize_with_metrics(
            batch_df.unionByName(open_df).selectExpr(
                "*",
                f"{format_timestamp(seconds_sql)} AS stamp",
                f"{format_timestamp(tick_sql)} AS tick",
            ),
            "collect_set(tick) AS ticks",
            f"coalesce({previous_tick_sql}, '{MIN_TIMESTAMP}') AS since",
            f"coalesce(max(stamp), '{MIN_TIMESTAMP}') AS now",
            "string(max(queued_at)) AS latest",
            f"collect_set(left(stamp, 8)) FILTER (WHERE queued_at < {watermark_sql}) AS straggling",
        )

    def _decide(
        self,
        candidates_df: DataFrame,
        metrics: Row,
        serving_state: ServingState,
        batch_id: int,
    ) -> DataFrame:
        enriched_df, offers_df = self._offers(
            candidates_df, metrics["ticks"], serving_state
        )
        logged_df = self._log.read(metrics["straggling"]).filter(
            f"load != '{batch_id}'"
        )
        best_offer_sql = "min(struct(-priority AS cost, candidate_id)) AS best"
        winners_df = (
            aggregate(
                offers_df.filter("priority IS NOT NULL"), _USER_TIME_KEY, best_offer_sql
            )
            .join(logged_df.filter("decision = 'send'"), _USER_TIME_KEY, "left_anti")
            .selectExpr("best.candidate_id", "true AS wins")
        )
        scored_df = enriched_df.join(
            offers_df.drop(*_USER_TIME_KEY), "candidate_id", "left"
        )
        return scored_df.join(winners_df, "candidate_id", "left").selectExpr(
            "*",
            """CASE WHEN score IS NULL THEN 'unscored'
                    WHEN priority IS NULL THEN 'ineligible'
                    WHEN wins THEN 'send'
                    ELSE 'outranked'
               END AS decision""",
            f"""if(queued_at = {_timestamp_literal(metrics["latest"])}, '{_OPEN}',
                   coalesce(left(stamp, 8), '{_UNDATED}')) AS ds""",
        )

    def _offers(
        self,
        candidates_df: DataFrame,
        ticks: Sequence[str],
        serving_state: ServingState,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidates joined to their effective intervals, and the scored offers."""
        spark = candidates_df.sparkSession
        intervals = []
        menu_ids = {}
        timelines = (table.stamps for table in serving_state)
        for tick, *bounds, version, model_ts, price_ts in _iter_effective_intervals(
            ticks, *timelines
        ):
            menu_id = menu_ids.setdefault((version, model_ts), len(menu_ids))
            intervals.append(
                (tick, *bounds, model_ts, self._unless_stale(price_ts, tick), menu_id)
            )
        enriched_df = candidates_df.join(
            create_local_df(spark, intervals, _INTERVAL_SCHEMA), "tick", "left"
        )
        enriched_df = enriched_df.filter(
            "stamp IS NULL OR since <= stamp AND stamp < until"
        )

        def build_price_lookup() -> Lookup:
            prices_df = serving_state.prices.rows.filter(
                in_predicate("ts", (ts for *_, ts, _ in intervals if ts))
            )
            deduplicated_df = aggregate(
                prices_df, ["ts", *PACING_KEY], *agg_exprs("max", ["theta", "dual"])
            )
            valid_df = deduplicated_df.filter("theta > 0 AND dual IS NOT NULL")
            return Lookup(valid_df.selectExpr("ts AS price_ts", *PACING_KEY, "dual"))

        catalog_df = serving_state.catalog.rows
        models_df = serving_state.models.rows.filter(
            in_predicate("ts", (ts for _, ts in menu_ids if ts))
        )
        arms, prices = run_together(
            spark,
            lambda: deduplicate_arms(
                build_arm_menus(catalog_df, models_df, list(menu_ids))
            ),
            build_price_lookup,
        )
        scoring_input_df = enriched_df.select(
            "candidate_id", *_USER_TIME_KEY, *PACING_KEY, "feature", "menu", "price_ts"
        )
        priced_df = prices.join(
            scoring_input_df, ["price_ts", *PACING_KEY], "left", by="candidate_id"
        )
        priority_sql = (
            "if(user_id IS NOT NULL AND score > 0, score * dual, NULL) AS priority"
        )
        scored_df = select_best_arms(priced_df, arms)
        return enriched_df, materialize(
            scored_df.selectExpr(
                "candidate_id", *_USER_TIME_KEY, "template_id", "score", priority_sql
            )
        )

    def _unless_stale(self, price_ts: str | None, tick: str) -> str | None:
        has_ttl = price_ts and self._price_seconds
        return (
            None
            if has_ttl and add_seconds(price_ts, self._price_seconds) < tick
            else price_ts
        )


def _timestamp_literal(timestamp: str | None) -> str:
    return f"TIMESTAMP_NTZ '{timestamp}'" if timestamp else "NULL"


def _iter_effective_intervals(
    ticks: Sequence[str],
    versions: Sequence[str],
    model_timestamps: Sequence[str],
    price_timestamps: Sequence[str],
) -> Iterator[tuple[str | None, ...]]:
    """Split each tick wherever a catalog version, model snapshot or price snapshot takes effect.

    Yields ``(tick, since, until, version, model_ts, price_ts)``, where the last three are in effect
    during ``[since, until)``.
    """
    price_ts_by_effective_ts = {
        add_seconds(ts, TICK_SECONDS): ts for ts in price_timestamps
    }
    timelines = (versions, model_timestamps, list(price_ts_by_effective_ts))
    changes_by_tick = defaultdict(set)
    for timestamps in timelines:
        for ts in timestamps:
            changes_by_tick[floor_to_tick(ts)].add(ts)
    for tick in ticks:
        for since, until in pairwise(
            [*sorted({tick, *changes_by_tick[tick]}), MAX_TIMESTAMP]
        ):
            version, model_ts, effective_ts = (
                last_at_or_before(timestamps, since) for timestamps in timelines
            )
            yield tick, since, until, version, model_ts, price_ts_by_effective_ts.get(
                effective_ts
            )

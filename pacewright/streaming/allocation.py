"""Incrementally update a tick's send list as candidates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pacewright.operators.allocation import (
    SEND_SCHEMA,
    best_offer_per_user,
    add_priority,
)
from pacewright.operators.scoring import build_offers
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import Folder
from pacewright.sources.merged import LayeredTable
from pacewright.streaming.sink import build_foreach_batch_writer


class SendList:
    """Tracks the best offer so far for each user, under fixed models and prices.

    Each micro-batch upserts only the users it has offers for. Offers computed with other models or
    prices are not comparable and need a separate folder.
    """

    def __init__(self, folder: Folder, arms: Lookup, prices: Lookup):
        schema = f"{SEND_SCHEMA}, n_eligible bigint"
        self.offers = LayeredTable(folder / "best_offers", schema, best_offer_per_user)
        self._folder = folder
        self._arms = arms
        self._prices = prices

    def query(self, candidates_df: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            candidates_df, self._folder, "allocation_stream", self._update
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        offers_df = add_priority(build_offers(batch_df, self._arms, self._prices))
        self.offers.upsert(best_offer_per_user(offers_df), batch_id)

"""Write access to the state tables, for jobs that update them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pacewright.operators.controllers import Controller
from pacewright.operators.feedback import DIM
from pacewright.operators.models import import_models
from pacewright.session import small_arrow_batches
from pacewright.sources.folders import resolve_state_folder
from pacewright.sources.tables import DataDir, read_table, resolve_table_name
from pacewright.state.controllers import (
    ControllerTable,
    ControllerState,
    CatalogControllerState,
)
from pacewright.state.models import ModelTable, ModelState, CatalogModelState
from pacewright.state.view import MODEL_LOGS, StateView

# Selects the input table rows used to seed a new state table.
SeedFilter = Callable[[DataFrame], DataFrame]


def everything(stored: DataFrame) -> DataFrame:
    return stored


def seed_before(ts: str) -> SeedFilter:
    return lambda stored: stored.filter(f"ts < '{ts}'")


class StateStore:
    """Opens state tables for writing, creating them if they do not exist.

    A state table that maps to a warehouse table is updated in place. Any other is stored in the
    state folder and seeded on first use with the input table rows selected by ``start``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, state_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = resolve_state_folder(spark, state_dir)

    def view(self, dim: int = DIM) -> StateView:
        return StateView(self.spark, self.data_dir, self.folder.path, dim)

    def controller(
        self, controller: Controller, start: SeedFilter | None = everything
    ) -> ControllerTable:
        name = controller.state_table
        if warehouse_table := resolve_table_name(self.data_dir, name):
            return CatalogControllerState(controller, self.spark, warehouse_table)
        table = ControllerState(controller, self.folder)
        if start:
            table.seed(lambda: start(self._stored(name)))
        return table

    def models(
        self,
        start: SeedFilter | None = everything,
        name: str = "linucb_state",
        dim: int = DIM,
    ) -> ModelTable:
        if warehouse_table := resolve_table_name(self.data_dir, name):
            return CatalogModelState(
                self.spark, warehouse_table, dim, name, MODEL_LOGS[name]
            )
        table = ModelState(self.folder, dim, name, MODEL_LOGS[name])
        if start:
            with small_arrow_batches(self.spark):
                table.seed(lambda: import_models(start(self._stored(name)), dim))
        return table

    def ensure_live(self, name: str, initial_update: Callable[[], object]) -> None:
        """Run the initial update if no job has written the table yet, or if it was interrupted."""
        marker_folder = self.folder / "first_updates" / name
        if marker_folder.names() == ["begun"] or not self.view().is_live(name):
            marker_folder.mark("begun")
            initial_update()
            marker_folder.mark("finished")

    def _stored(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

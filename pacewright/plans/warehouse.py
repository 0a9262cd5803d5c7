"""Register the inputs and state as warehouse tables that can be queried by name.

Once they are registered, any job can run on them: pass ``Named(database)`` as its ``data_dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import DEFAULT_CLOCK
from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.operators.frames import aggregate, agg_exprs
from pacewright.operators.models import import_models
from pacewright.operators.state_listing import LISTING_KEY, list_state
from pacewright.plans.inputs import MODEL_TICK, PACING_TICK
from pacewright.plans.models import linucb_update
from pacewright.plans.operations import (
    RETENTION_DAYS,
    read_validated_refresh_inputs,
    state_retention,
)
from pacewright.plans.pacing import knapsack_update, pid_update
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.folders import Folder, resolve_state_folder
from pacewright.sources.tables import (
    SCHEMAS,
    DataDir,
    TableLocations,
    read_table,
    resolve_controller_inputs,
    resolve_table_name,
    resolve_table_path,
)
from pacewright.sources.warehouse import (
    Named,
    CatalogSnapshotTable,
    create_database,
    create_external_table,
    get_database_name,
)

_INPUTS = (
    "delivery_plan",
    "consumption",
    "bucket_config",
    "template_catalog",
    "feedback",
)


@job
def warehouse_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tick: str = PACING_TICK,
    model_tick: str = MODEL_TICK,
    database: str = "",
    state_dir: str | None = None,
) -> DataFrame:
    """Run the three updates and retention on catalog tables, and summarize the resulting state.

    Unregistered tables are registered in ``database``, whose default is derived from the state
    folder. The controllers run for ``tick`` and the click models for ``model_tick``.
    """
    parsed_tick = DEFAULT_CLOCK.tick(tick)
    DEFAULT_CLOCK.tick(model_tick)
    read_validated_refresh_inputs(spark, data_dir, (parsed_tick, parsed_tick))
    folder = resolve_state_folder(spark, state_dir)
    target_db = Named(database) if database else get_database_name(folder)
    tables = register_tables(data_dir, target_db, folder / "warehouse")

    run_together(
        spark,
        lambda: pid_update(spark, tables, tick=tick),
        lambda: knapsack_update(spark, tables, tick=tick),
        lambda: linucb_update(spark, tables, tick=model_tick),
    )
    state_retention(spark, tables, tick=tick)

    read_by_name = partial(read_table, spark, tables)
    prices = {
        controller: read_by_name(controller.state_table)
        for controller in (PID, KNAPSACK)
    }
    state_df = list_state(prices, import_models(read_by_name("linucb_state")))
    value_cols = state_df.drop(*LISTING_KEY).columns
    return aggregate(
        state_df, LISTING_KEY, "count(*) AS n_rows", *agg_exprs("max", value_cols)
    )


def register_tables(
    data_dir: DataDir, database: Named, location: Folder
) -> TableLocations:
    """Register the update jobs' tables in a database, creating it at ``location`` if needed.

    Inputs become external tables, without copying data. State tables will be written to, so they
    are copied once, partitioned by ``ts``. Tables that are already registered keep their names.
    """
    spark = location.spark
    create_database(database, location)

    def register_table(alias: str, name: str, source: DataDir) -> Named:
        if catalog_name := resolve_table_name(source, name):
            return catalog_name
        if name in RETENTION_DAYS:
            state_table = CatalogSnapshotTable(spark, database / alias, SCHEMAS[name])
            state_table.seed(lambda: read_table(spark, source, name))
        else:
            _register_parquet_table(
                database / alias, Folder(spark, resolve_table_path(source, name))
            )
        return database / alias

    sources = {name: (name, data_dir) for name in (*_INPUTS, *RETENTION_DAYS)}
    for controller in (PID, KNAPSACK):
        if (
            plan_source := resolve_controller_inputs(data_dir, controller.name)
        ) != data_dir:
            sources[f"{controller.name}_plan"] = ("delivery_plan", plan_source)
    steps = (
        partial(register_table, alias, *source) for alias, source in sources.items()
    )
    return TableLocations(
        database, dict(zip(sources, run_together(spark, *steps), strict=True))
    )


def _register_parquet_table(table: Named, location: Folder) -> None:
    """Register Parquet files as an external table, inferring the schema and partition columns."""
    spark, partition_cols, current_dir = location.spark, [], location
    while partition_dirs := [name for name in current_dir.names() if "=" in name]:
        partition_cols.append(partition_dirs[-1].partition("=")[0])
        current_dir = current_dir / partition_dirs[-1]
    reader = (
        spark.read.option("basePath", location.path) if partition_cols else spark.read
    )
    # Partition type inference would treat ds and ts as numeric, so declare them as strings.
    dtypes = reader.parquet(current_dir.path).dtypes
    columns = (
        f"`{name}` {'string' if name in ('ds', 'ts') else dtype}"
        for name, dtype in dtypes
    )
    create_external_table(table, ", ".join(columns), location, partition_cols)

"""Union the three state tables into a single listing for inspection."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from pacewright.operators.controllers import Controller
from pacewright.operators.feedback import DIM

LISTING_KEY = ["state_table", "ts", "state_key"]


def list_state(
    controller_states: Mapping[Controller, DataFrame], models: DataFrame
) -> DataFrame:
    """Return all state rows with a ``state_key`` of either ``job_id:iscons`` or ``template_id``.

    Controller rows populate ``shortfall`` and ``dual``; model rows populate ``a00`` and the
    coefficients.
    """
    controller_dfs = [
        state_df.selectExpr(
            f"'{controller.state_table}' AS state_table",
            "ts",
            "concat(coalesce(string(job_id), ''), ':', iscons) AS state_key",
            f"{controller.shortfall_column} AS shortfall",
            "dual",
        )
        for controller, state_df in controller_states.items()
    ]
    coefficients = models.selectExpr(
        "'linucb_state' AS state_table",
        "ts",
        "template_id AS state_key",
        "param_a[0] AS a00",
        *(f"param_theta[{i}] AS theta{i}" for i in range(DIM)),
    )
    return reduce(DataFrame.unionByName, controller_dfs).unionByName(
        coefficients, allowMissingColumns=True
    )

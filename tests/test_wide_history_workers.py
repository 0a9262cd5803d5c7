"""Tests that computing the history of wide models uses one Python worker per task."""

from pacewright.operators.feedback import BatchSums
from pacewright.operators.linucb import linucb_history
from pacewright.operators.models import MODEL_SCHEMA
from tests.made_up import make_df

VERSION = "20241102210000"


def test_models_are_summed_and_inverted_in_single_map_in_arrow(spark, capsys):
    catalog_df = make_df(spark, "template_catalog", [(1, 0, "a", "s", VERSION)])
    sums_df = make_df(spark, "ts string, template_id string, terms array<double>", [])
    previous_df = make_df(spark, MODEL_SCHEMA, [])
    history_df = linucb_history(
        catalog_df, BatchSums(sums_df, []), previous_df, [VERSION], dim=4
    )
    history_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert [row.param_ani[::5] for row in history_df.collect()] == [[1.0] * 4] * 2

"""Tests that a task keeps only a few models in memory, however many it updates."""

import numpy as np

from pacewright.operators.packed_history import compute_cumulative_sums
from tests.made_up import make_arrow_table, make_df

STEPS_SCHEMA = (
    "template_id string, run int, terms array<double>, pooled_theta array<double>"
)


def test_large_batch_of_steps_is_processed_in_small_chunks(spark, monkeypatch):
    steps_df = make_df(spark, STEPS_SCHEMA, [])
    monkeypatch.setattr(
        type(steps_df),
        "mapInArrow",
        lambda df, func, _: captured_funcs.append(func) or df,
    )
    captured_funcs = []
    single_message_terms = [1.0] + [0.0] * 103
    compute_cumulative_sums(steps_df, 13)
    rows = [
        (f"arm{i}", run, single_message_terms, None)
        for i in range(2000)
        for run in range(1, 6)
    ]
    chunks = list(captured_funcs[0](make_arrow_table(STEPS_SCHEMA, rows).to_batches()))
    assert max(chunk.nbytes for chunk in chunks) < 2 * 2**20
    top_left_entries = np.concatenate(
        [chunk["param_a"].flatten().to_numpy()[::169] for chunk in chunks]
    )
    assert top_left_entries.tolist() == [2, 3, 4, 5, 6] * 2000

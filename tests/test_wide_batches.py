"""Tests that Arrow batches sent to Python stay small, however many wide models a task has."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from pacewright.functions import linalg
from pacewright.plans import experiments, models, streams
from pacewright.session import configured
from tests.made_up import write_tables

N_ARMS = 2500
STORED = "20241102090000"
FED = "20241102150000"
VERSION = "20241102210000"
SMALL_BATCH_BYTES = 1.25 * 2**20


@pytest.fixture(scope="module")
def many_arms_dir(tmp_path_factory):
    """Write inputs where each arm has stored A = 2I, b = 0 and one click with all-zero features."""
    main_ids = [f"m{i}" for i in range(N_ARMS)]
    arrays = (2 * np.eye(13).ravel(), np.zeros(13), np.zeros(12))
    a, b, feature = (",".join(map(str, values)) for values in arrays)
    return write_tables(
        tmp_path_factory.mktemp("many_arms"),
        template_catalog=[(1, 0, main_id, "s", VERSION) for main_id in main_ids],
        wide_state=[(f"{main_id}:s", a, b, b, STORED) for main_id in main_ids],
        wide_feedback=[
            (i, f"{main_id}:s", feature, 1, 1, 0.5, FED)
            for i, main_id in enumerate(main_ids)
        ],
    )


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Record the size of each Arrow batch sent to Python, with all models in a single task."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    df_cls = type(spark.range(0))
    original_map_in_arrow = df_cls.mapInArrow
    original_arrow_udf = linalg.F.arrow_udf

    def record_size(batch):
        sizes.add((batch.nbytes,))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_size, batches)), schema
        )

    def spy_arrow_udf(func, return_type):
        def wrapper(matrices: pa.Array) -> pa.Array:
            return func(record_size(matrices))

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(df_cls, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(linalg.F, "arrow_udf", spy_arrow_udf)
    with configured(spark, "spark.sql.shuffle.partitions", 1):
        yield sizes


def collect_intercepts(coefficients_df):
    return [
        row.theta
        for row in coefficients_df.filter("i = 0 AND template_id <> 'ALL'").collect()
    ]


def test_stream_uses_small_batches(spark, many_arms_dir, batch_bytes):
    result = streams.linucb_wide_stream(spark, many_arms_dir)
    assert collect_intercepts(result) == pytest.approx([1 / 3] * N_ARMS)
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES


def test_update_uses_small_batches(spark, many_arms_dir, batch_bytes):
    result = models.linucb_wide_update(spark, many_arms_dir, tick=VERSION)
    assert collect_intercepts(result.filter("j = 0")) == pytest.approx([1 / 3] * N_ARMS)
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES


def test_catch_up_uses_small_batches(spark, many_arms_dir, batch_bytes):
    result = models.linucb_wide_catch_up(spark, many_arms_dir, tick=VERSION)
    assert collect_intercepts(result) == pytest.approx([1 / 3] * N_ARMS)
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES


def test_discounted_fit_uses_small_batches(spark, many_arms_dir, batch_bytes):
    result = experiments.linucb_wide_discounted(spark, many_arms_dir)
    assert collect_intercepts(result) == pytest.approx([1 / 2] * N_ARMS)
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES

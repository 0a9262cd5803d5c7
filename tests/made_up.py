"""Small synthetic input tables for the tests. Many rows are deliberately malformed."""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pacewright.functions.clock import DEFAULT_CLOCK, parse_timestamp
from pacewright.sources.tables import SCHEMAS, TableLocations, resolve_table_path

CONFIG = "10:0.01:0.005:0.5:10,20:2e-2:.01:-1:2.5"

_ARROW_TYPES = {
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_JOB_IDS = [1, 2, 3, -4, 2**40]
_BUCKETS = [10, 20]
_MAIN_TEMPLATE_IDS = ["m1", "M1", " m1", "", "ｍ", "\U0001d426", "it's"]
_SUB_TEMPLATE_IDS = ["s1", "s:2", ""]
_BAD_FEATURES = [
    *(
        None,
        "",
        "  ",
        "[]",
        "1",
        "1,2,3",
        "1,",
        "nan,1",
        "1e999,0",
        "0.5d,1",
        "[1,2",
        "[[1,2]]",
    ),
    *("1,2\n", "\t1,2", "0x1p3,1", "１,2", "1 2,3", "[1],[2]"),
]
_BATCH_TIMESTAMPS = [
    *(
        "20240310023000",
        "20241102150000",
        "20241102203007",
        "20241103090000",
        "20241103110000",
    ),
    *("20241104150000", "20241105030000", "20241106000000"),
]
_CATALOG_VERSIONS = [
    *(
        "20241001000000",
        "20241102150000",
        "20241102210000",
        "20241103030000",
        "20241103110000",
    ),
    *("20241103150000", "20241104090000", "20241104210000", "20241105210000"),
]


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts (missing keys become null)."""
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark, schema: str, rows):
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for the bucket config."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault("bucket_config", [(CONFIG,)])
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            resolve_table_path(data_dir, name),
        )
    return str(data_dir)


def inbox(data_dir, landing_dir: Path, *table_names):
    """Return input locations with the given tables redirected to landing directories."""
    return TableLocations(
        data_dir, {name: str(landing_dir / name) for name in table_names}
    )


def append_input(df, inputs, table_name):
    df.coalesce(1).write.mode("append").parquet(resolve_table_path(inputs, table_name))


def format_vector(values):
    return ",".join(repr(float(value)) for value in np.ravel(values))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate inputs with nulls, duplicates, gaps, unusual IDs, DST transitions and a hot key."""
    rng = random.Random(seed)
    return {
        "delivery_plan": _with_duplicates(rng, _plan(rng)),
        "consumption": _with_duplicates(rng, _generate_consumption(rng)),
        "pid_state": _with_duplicates(
            rng, _generate_controller_state(rng, _generate_pid_values)
        ),
        "knapsack_state": _with_duplicates(
            rng, _generate_controller_state(rng, _generate_knapsack_values)
        ),
        "template_catalog": _with_duplicates(rng, _catalog(rng)),
        "feedback": _with_duplicates(rng, _generate_feedback(rng)),
        "model_terms": _with_duplicates(rng, _generate_model_terms(rng)),
        "linucb_state": list(_models(rng)),
        "send_candidates": list(_candidates(rng)),
        "embeddings": list(_generate_embeddings(rng)),
        "wide_feedback": _with_duplicates(rng, _generate_wide_feedback(rng)),
        "wide_state": list(_generate_wide_models(rng)),
        "live_candidates": list(_generate_live_candidates(rng)),
    }


def _maybe_null(rng, value, null_rate=0.06):
    return None if rng.random() < null_rate else value


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows, then add skew by repeating one row to fill a third of the table."""
    rows = list(rows)
    rows += rng.sample(rows, len(rows) // 10)
    rows += [rng.choice(rows)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_ticks():
    for day in ("20240308", "20241031", "20241101"):
        for tick in DEFAULT_CLOCK.ticks_steered_by(day):
            if tick.local.hour in (0, 1, 3, 20, 23):
                yield tick


def _plan(rng):
    # These two campaigns always have spare capacity, so that there is something to allocate.
    yield from ((job_id, 900, 480, "20241031", 23, 45) for job_id in _JOB_IDS[:2])
    days = ("20240308", "20241031", "20241101")
    hours = (0, 1, 2, 3, 20, 23)
    for ds, hh, mm in product(days, hours, (0, 7, 15, 30, 45)):
        if (ds, hh, mm) in (("20241101", 0, 0), ("20241031", 20, 30)):
            continue
        for job_id in rng.choices([*_JOB_IDS, None], k=9):
            budget = rng.choice([0, 60, 400, 400, 400, 3 * 2**32])
            target = rng.randint(-20, 120) + 6 * hh
            yield job_id, _maybe_null(rng, budget), _maybe_null(
                rng, target, 0.15
            ), ds, hh, mm


def _generate_consumption(rng):
    for tick in _generate_ticks():
        for _ in range(rng.choice([0, 8, 12, 12])):
            slot = tick.source + timedelta(minutes=rng.choice([0] * 12 + [4]))
            delay = timedelta(
                seconds=rng.choice([-60, 30, 30, 30, 900, 900.000001, 30000])
            )
            yield (
                *(
                    rng.choice([*_JOB_IDS, 9, None]),
                    rng.choice([*_BUCKETS * 4, 0, None]),
                ),
                *(f"{slot:%Y%m%d}", slot.hour, slot.minute),
                *(
                    _maybe_null(rng, rng.randint(-3, 45)),
                    _maybe_null(rng, slot + delay),
                ),
            )


def _generate_pid_values(rng):
    return (
        _maybe_null(rng, rng.uniform(-1, 1), 0.2),
        _maybe_null(rng, rng.randint(-9, 9), 0.2),
        0,
    )


def _generate_knapsack_values(rng):
    theta = rng.choice([0.0, 1.0, 0.25, 0.25, 0.5, rng.random()])
    return 5, theta, 0.1, None if theta == 1 else 1 / (1 - theta)


def _generate_controller_state(rng, generate_values):
    for ts in ("20241027104500", "20241027110000", "20241103104500", "20241103110000"):
        for _ in range(3 if ts == "20241103110000" else 16):
            yield rng.choice([*_JOB_IDS, None]), rng.choice(_BUCKETS), *generate_values(
                rng
            ), ts


def _catalog(rng):
    yield from ((job_id, 0, "m1,M1", "s1", "20241103110000") for job_id in _JOB_IDS[:2])
    for ts, job_id in product(_CATALOG_VERSIONS, [*_JOB_IDS, None]):
        main_ids, sub_ids = (
            ",".join(rng.choices(ids, k=rng.randint(1, 3)))
            for ids in (_MAIN_TEMPLATE_IDS, _SUB_TEMPLATE_IDS)
        )
        variant = 1 if ts == "20241104090000" else rng.choice([0] * 8 + [1, None])
        yield job_id, variant, _maybe_null(rng, main_ids), _maybe_null(rng, sub_ids), ts


def _generate_feature(rng):
    if rng.random() < 0.15:
        return rng.choice(_BAD_FEATURES)
    f1 = rng.choice([0.25, 2.5e-05, rng.random()])
    f2 = rng.choice([0, 1, -7, rng.gauss(0, 1)])
    return rng.choice(["{},{}", " [ {} , {} ] ", "{:+E},{:.3f}"]).format(f1, f2)


def _generate_feedback(rng):
    arms = [
        f"{main}:{sub}" for main, sub in product(_MAIN_TEMPLATE_IDS, _SUB_TEMPLATE_IDS)
    ] + ["ALL", "", "solo", None]
    start_times = [
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 17),
        datetime(2024, 11, 3, 10),
    ]
    start_times += [
        datetime(2024, 11, 3, 14),
        datetime(2024, 11, 3, 16),
        datetime(2024, 11, 4, 15),
    ]
    for impression in range(700):
        offset = timedelta(seconds=rng.randint(0, 24) * 300 + rng.choice([0, -0.5, 1]))
        yield (
            *(
                impression // 2,
                rng.choice(arms),
                _generate_feature(rng),
                rng.choice([0, 0, 1, 1, 2, None]),
            ),
            *(rng.choice([*_JOB_IDS, 9, None]), rng.choice([*_BUCKETS * 4, 0, None])),
            *(
                _maybe_null(rng, rng.randint(1, 25)),
                _maybe_null(rng, rng.choice(start_times) + offset),
            ),
            rng.choice(_BATCH_TIMESTAMPS),
        )


def _models(rng):
    arms = [
        f"{main}:{sub}" for main, sub in product(_MAIN_TEMPLATE_IDS, _SUB_TEMPLATE_IDS)
    ]
    indefinite = np.array([[0, 2, 0], [2, 0.3, 0], [0, 0, -1.7]])
    for ts in ("20241019150000", "20241026150000", "20241102150000"):
        for arm in rng.sample(arms, 14) + ([] if ts == "20241026150000" else ["ALL"]):
            samples = range(rng.choice([0, 2, 30]))
            x = np.array([[1, rng.random(), rng.gauss(0, 1)] for _ in samples]).reshape(
                -1, 3
            )
            a = indefinite if arm == "M1:s1" else np.eye(3) + x.T @ x
            b = x[::3].sum(axis=0) + 1e-5
            inverse = np.linalg.inv(a)
            stored_inverse = inverse - np.triu(np.ones(3)) * (rng.random() < 0.15)
            yield arm, f" [{format_vector(a)}] ", format_vector(
                stored_inverse
            ), format_vector(b), format_vector(inverse @ b), ts


def _generate_model_terms(rng):
    for arm, dim in product(["a", "A", "", None], [1, 2, 3, 7]):
        for _ in range(rng.randint(1, 4)):
            x = np.array(
                [rng.gauss(0, 1) * 10 ** rng.randint(-6, 0) for _ in range(dim)]
            )
            serialized_terms = (format_vector(np.outer(x, x)), format_vector(x))
            outer_product, reward = (
                rng.choice([term] * 40 + _BAD_FEATURES) for term in serialized_terms
            )
            yield arm, dim, outer_product, reward
    yield "void", 4, None, "1,2"


def _candidates(rng):
    for candidate_id in range(300):
        queued_at = datetime(2024, 11, 3, 10) + timedelta(seconds=rng.randint(0, 5400))
        yield (
            *(
                candidate_id - 5,
                _maybe_null(
                    rng, rng.choice([1, rng.randint(1, 90), rng.randint(1, 90)])
                ),
            ),
            *(
                rng.choice([*_JOB_IDS * 2, 9, None]),
                rng.choice([*_BUCKETS * 4, 0, None]),
            ),
            *(_generate_feature(rng), _maybe_null(rng, queued_at)),
        )


def _generate_live_candidates(rng):
    """Generate candidates around catalog versions, snapshots, the first live prices and a daily reset."""
    timestamps = (
        "20240901000000",
        "20241027110000",
        "20241103111500",
        "20241103151500",
        *_CATALOG_VERSIONS,
    )
    for candidate_id, user_id, *offer_fields, _ in _candidates(rng):
        offset = timedelta(seconds=rng.choice([0, 0, -1e-6]))
        queued_at = (
            parse_timestamp(rng.choice([*timestamps, *timestamps[2:4] * 6])) + offset
        )
        yield candidate_id, user_id and user_id % 5, *offer_fields, _maybe_null(
            rng, queued_at
        )


def _generate_embeddings(rng):
    shared_vector = [rng.random() for _ in range(64)]
    invalid_vectors = [
        None,
        [],
        shared_vector[1:],
        [None, *shared_vector[1:]],
        [float("nan"), *shared_vector[1:]],
    ]
    for vec_id in range(120):
        unique_vector = [rng.gauss(0, 1) for _ in range(64)]
        embedding = rng.choice(
            [unique_vector] * 12 + [shared_vector] * 6 + invalid_vectors
        )
        yield vec_id, embedding, rng.choice([0, 0, 0, -1, 7, None])


def _generate_wide_feedback(rng):
    arms = [
        f"{main}:{sub}" for main, sub in product(_MAIN_TEMPLATE_IDS, _SUB_TEMPLATE_IDS)
    ] + ["ALL", "solo", None]
    for impression in range(500):
        features = format_vector(
            [rng.gauss(0, 1) for _ in range(rng.choice([12] * 9 + [11, 13]))]
        )
        yield (
            *(
                impression // 2,
                rng.choice(arms),
                _maybe_null(rng, features),
                rng.choice([0, 1, 2, None]),
            ),
            *(
                rng.choice([*_JOB_IDS, 9, None]),
                rng.choice([0.5, 0.5, 0.01, 1.0, 0.0, 25.0, None]),
            ),
            rng.choice(_BATCH_TIMESTAMPS[1:4]),
        )


def _generate_wide_models(rng):
    arms = [
        f"{main}:{sub}" for main, sub in product(_MAIN_TEMPLATE_IDS, _SUB_TEMPLATE_IDS)
    ]
    for ts, arm in product(
        ("20241102090000", "20241102150000"), [*rng.sample(arms, 12), "ALL"]
    ):
        samples = range(20 if arm == "ALL" else rng.choice([0, 3, 20]))
        x = np.array(
            [[1, *(rng.gauss(0, 1) for _ in range(12))] for _ in samples]
        ).reshape(-1, 13)
        a, b = np.eye(13) + x.T @ x, x[::3].sum(axis=0)
        yield arm, format_vector(a), format_vector(b), format_vector(
            np.linalg.solve(a, b)
        ), ts

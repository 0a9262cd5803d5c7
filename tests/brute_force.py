"""Brute-force checks, in plain Python and NumPy, for jobs that have no reference SQL.

Each check is named after its job and takes the job's output rows and the data directory.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest

from pacewright.plans import sql
from tests.comparison import assert_same_rows, run_duckdb, run_reference_sql

RESTART_TICK = "20241103110000"
MODEL_TICK = "20241102210000"
TRAIN_THROUGH = "20241104150000"
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def check_result(name, rows, data_dir):
    """Compare a job's rows with its reference SQL, falling back to its check in this module."""
    if sql.has_statement(name):
        assert_same_rows(rows, run_reference_sql(data_dir, name))
    else:
        globals()[name](rows, data_dir)


def vector(text, length):
    """Parse a vector string of the given length, returning None if it is invalid."""
    body = (text or "").strip(" ")
    tokens = (body[1:-1] if body[:1] + body[-1:] == "[]" else body).split(",")
    if len(tokens) != length or not all(map(NUMBER_PATTERN.fullmatch, tokens)):
        return None
    numbers = np.array([float(token) for token in tokens])
    return numbers if np.isfinite(numbers).all() else None


def group(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return dict(groups)


def build_design_matrix(messages):
    x = np.array([[1, row["f1"], row["f2"]] for row in messages]).reshape(-1, 3)
    return x, np.array([row["r"] for row in messages], dtype=float)


def group_by_model(messages):
    by_arm = group(
        (row for row in messages if row["template_id"] is not None), "template_id"
    )
    return by_arm | {"ALL": messages}


def fit_ridge(messages, penalty=1, prior_mean=(0, 0, 0)):
    x, r = build_design_matrix(messages)
    return np.linalg.solve(
        penalty * np.eye(3) + x.T @ x, penalty * np.array(prior_mean) + x.T @ r
    )


def parse_timestamp(ts):
    return datetime.strptime(ts, "%Y%m%d%H%M%S")


def assert_quantile(estimate, values, quantile, relative_error):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    rank_tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def greedy_assignment(offers):
    served_users = set()
    send_counts = Counter()
    accepted = []
    for offer in sorted(
        offers, key=lambda offer: (-offer["score"], offer["candidate_id"])
    ):
        key = offer["job_id"], offer["iscons"]
        if (
            offer["user_id"] not in served_users
            and send_counts[key] < offer["capacity"]
        ):
            served_users.add(offer["user_id"])
            send_counts[key] += 1
            accepted.append({name: offer[name] for name in offer if name != "capacity"})
    return accepted


def compute_optimal_score(offers):
    """Return the optimal assignment's score, adding each user along the best augmenting path."""
    scores, capacity = defaultdict(dict), {}
    for offer in offers:
        key, user_scores = (offer["job_id"], offer["iscons"]), scores[offer["user_id"]]
        user_scores[key] = max(user_scores.get(key, 0), offer["score"])
        capacity[key] = offer["capacity"]
    assigned = {key: set() for key in capacity}
    for new_user, user_scores in scores.items():
        gain, predecessor, queue = (
            dict(user_scores),
            {key: (new_user, None) for key in user_scores},
            list(user_scores),
        )
        for key in queue:
            for user in assigned[key] if len(assigned[key]) == capacity[key] else ():
                for next_key, score in scores[user].items():
                    new_gain = gain[key] - scores[user][key] + score
                    if new_gain > gain.get(next_key, 0) + 1e-12:
                        gain[next_key], predecessor[next_key] = new_gain, (user, key)
                        queue.append(next_key)
        endpoints = [
            (gain[key], key, None) for key in gain if len(assigned[key]) < capacity[key]
        ]
        for key in gain:
            endpoints += [
                (gain[key] - scores[user][key], key, user) for user in assigned[key]
            ]
        best_gain, key, evicted = max(endpoints, key=lambda endpoint: endpoint[0])
        if best_gain > 0:
            assigned[key].discard(evicted)
            while key:
                user, source = predecessor[key]
                assigned[key].add(user)
                assigned.get(source, set()).discard(user)
                key = source
    return sum(scores[user][key] for key, users in assigned.items() for user in users)


def assert_prices_clear(rows, offers):
    by_key = group(offers, "job_id", "iscons")
    prices = {(row["job_id"], row["iscons"]): row["price"] for row in rows}
    assert len(rows) == len(by_key) and prices.keys() == by_key.keys()
    for row in rows:
        key_offers = by_key[row["job_id"], row["iscons"]]
        assert (row["n_offers"], row["capacity"]) == (
            len(key_offers),
            key_offers[0]["capacity"],
        )
        assert 0 <= row["price"] < math.inf
        assert row["n_offers"] > row["capacity"] or row["price"] == 0
    dual_bound = sum(row["capacity"] * row["price"] for row in rows) + sum(
        max(
            0,
            *(
                offer["score"] - prices[offer["job_id"], offer["iscons"]]
                for offer in user_offers
            ),
        )
        for user_offers in group(offers, "user_id").values()
    )
    optimal_score = compute_optimal_score(offers)
    assert optimal_score - 1e-9 <= dual_bound <= 1.005 * optimal_score + 1e-9


def capped_allocation(rows, data_dir):
    assert_same_rows(
        rows, greedy_assignment(run_reference_sql(data_dir, "open_offers"))
    )


def clearing_prices(rows, data_dir):
    assert_prices_clear(rows, run_reference_sql(data_dir, "open_offers"))


def model_export(rows, data_dir):
    assert_exported(rows, run_reference_sql(data_dir, "linucb_first_run"))


def snapshot_export(rows, data_dir):
    assert_exported(rows, run_reference_sql(data_dir, "linucb_update"))
    for row in rows:
        assert row["inv00"] == vector(row["param_ani"], 9)[0]
        assert row["b0"] == vector(row["param_b"], 3)[0]


def assert_exported(rows, models):
    models_by_arm = {model["template_id"]: model for model in models}
    assert sorted(row["template_id"] for row in rows) == sorted(models_by_arm)
    matrix_indices = [f"{min(i, j)}{max(i, j)}" for i in range(3) for j in range(3)]
    column_prefixes = {
        "param_a": "a",
        "param_ani": "inv",
        "param_b": "b",
        "param_theta": "theta",
    }
    for row in rows:
        model = models_by_arm[row["template_id"]]
        for param, prefix in column_prefixes.items():
            expected = [
                model[f"{prefix}{index}"]
                for index in (matrix_indices if prefix in ("a", "inv") else "012")
            ]
            assert not set(row[param]) & set("[] ")
            assert vector(row[param], len(expected)) == pytest.approx(
                expected, rel=1e-8, abs=1e-9
            )
        assert row["a00"] == model["a00"] and row["ts"] == model["ts"]
        assert [row[f"theta{i}"] for i in range(3)] == list(
            vector(row["param_theta"], 3)
        )
        assert (
            row["a00"] != 1 or row["param_a"] == "1.0,0.0,0.0,0.0,1.0,0.0,0.0,0.0,1.0"
        )


def audited(model):
    a = np.reshape(model["a"], (3, 3))
    inverse = np.linalg.inv(a)
    return {
        "ts": model["ts"],
        "template_id": model["template_id"],
        "impressions": model["a"][0] - 1,
        "untrained": not model["trained"],
        "inverse_ok": bool(np.abs(inverse.ravel() - model["m"]).max() <= 1e-6),
        "theta_ok": bool(np.abs(inverse @ model["b"] - model["theta"]).max() <= 1e-6),
        "positive_definite": all(np.linalg.det(a[:n, :n]) > 0 for n in (1, 2, 3)),
        "condition_number": np.linalg.cond(a),
    }


def model_audit(rows, data_dir):
    assert_same_rows(
        rows, list(map(audited, run_reference_sql(data_dir, "stored_models")))
    )


def evaluate_snapshot(messages, models, get_listings):
    """Return a snapshot's calibration error and the rewards where the mild policy picks the logged arm."""
    pooled = {
        "m": np.eye(3),
        "theta": models["ALL"]["theta"] if "ALL" in models else np.zeros(3),
    }
    trained = {
        arm: model for arm, model in models.items() if model["trained"] and arm != "ALL"
    }
    bin_errors, matched_rewards = Counter(), []
    for message in messages:
        x = np.array([1, message["f1"], message["f2"]])
        logged_arm = message["template_id"]
        p = min(max(x @ trained.get(logged_arm, pooled)["theta"], 0), 1)
        bin_errors[logged_arm in trained, min(int(20 * p), 19)] += (
            p - message["r"]
        ) / len(messages)
        scores = {}
        for arm in sorted(listing["template_id"] for listing in get_listings(message)):
            model = trained.get(arm, pooled)
            variance = x @ np.reshape(model["m"], (3, 3)) @ x
            scores[arm] = x @ model["theta"] + 0.2 * math.sqrt(max(variance, 0))
        if scores and max(scores, key=scores.get) == logged_arm:
            matched_rewards.append(message["r"])
    return sum(map(abs, bin_errors.values())) if messages else None, matched_rewards


def model_monitoring(rows, data_dir):
    snapshots = sorted(group(run_reference_sql(data_dir, "live_models"), "ts").items())
    feedback = run_reference_sql(data_dir, "valid_feedback")
    get_listings = build_listings_lookup(data_dir)
    expected, prev_models = [], None
    for (ts, snapshot), (next_ts, _) in pairwise([*snapshots, ("9", None)]):
        models = {model["template_id"]: model for model in snapshot}
        prev_models, messages = prev_models or models, [
            row for row in feedback if ts < row["ts"] <= next_ts
        ]
        model_pairs = [
            (models[arm], prev_models[arm])
            for arm in models.keys() & prev_models.keys()
        ]
        error, matched_rewards = evaluate_snapshot(messages, models, get_listings)
        get_checks = itemgetter("inverse_ok", "theta_ok", "positive_definite")
        expected.append(
            {
                "ts": ts,
                "n_models": len(snapshot),
                "n_untrained": sum(not model["trained"] for model in snapshot),
                "n_faulty": sum(
                    not all(get_checks(audited(model))) for model in snapshot
                ),
                "n_added": len(models.keys() - prev_models.keys()),
                "n_dropped": len(prev_models.keys() - models.keys()),
                "n_restarted": sum(
                    new["a"][0] < old["a"][0] for new, old in model_pairs
                ),
                "max_theta_shift": max(
                    (
                        math.dist(new["theta"], old["theta"])
                        for new, old in model_pairs
                        if expected
                    ),
                    default=None,
                ),
                "n_judged": len(messages),
                "calibration_error": error,
                "n_matched": len(matched_rewards),
                "n_matched_clicks": sum(matched_rewards),
            }
        )
        prev_models = models
    assert_same_rows(rows, expected)


def model_repair(rows, data_dir):
    expected = []
    for model in run_reference_sql(data_dir, "stored_models"):
        inverse = np.linalg.inv(np.reshape(model["a"], (3, 3)))
        theta = inverse @ model["b"]
        errors = {
            "inverse_error": np.abs(inverse.ravel() - model["m"]).max(),
            "theta_error": np.abs(theta - model["theta"]).max(),
        }
        if max(errors.values()) > 1e-6:
            fitted = {f"theta{i}": value for i, value in enumerate(theta)}
            expected.append(
                {name: model[name] for name in ("ts", "template_id")} | errors | fitted
            )
    assert_same_rows(rows, expected)


def _iter_term_groups(data_dir):
    terms = run_duckdb(data_dir, "FROM model_terms WHERE template_id IS NOT NULL")
    for (arm, dim), arm_terms in group(terms, "template_id", "dim").items():
        pairs = [
            (vector(term["dot"], dim * dim), vector(term["b_x"], dim))
            for term in arm_terms
        ]
        valid_terms = [
            (dot.reshape(dim, dim), b) for dot, b in pairs if dot is not None
        ]
        yield {"template_id": arm, "dim": dim}, valid_terms


def invert_models(rows, data_dir):
    expected = []
    for model, terms in _iter_term_groups(data_dir):
        inverse = np.linalg.inv(np.eye(model["dim"]) + sum(dot for dot, _ in terms))
        expected += [
            model | {"i": i, "j": j, "entry": v}
            for (i, j), v in np.ndenumerate(inverse)
        ]
    assert_same_rows(rows, expected)


def model_coefficients(rows, data_dir):
    expected = []
    for model, terms in _iter_term_groups(data_dir):
        complete_terms = [(dot, b) for dot, b in terms if b is not None]
        a = np.eye(model["dim"]) + sum(dot for dot, _ in complete_terms)
        theta = np.linalg.solve(
            a, np.zeros(model["dim"]) + sum(b for _, b in complete_terms)
        )
        for i, value in enumerate(theta):
            expected.append(
                model | {"i": i, "n_terms": len(complete_terms), "theta": value}
            )
    assert_same_rows(rows, expected)


def wide_confidence(rows, data_dir):
    labelled = run_duckdb(
        data_dir, "FROM embeddings WHERE label IS NOT NULL AND len(embedding) = 64"
    )
    valid_rows = [
        row for row in labelled if np.isfinite(np.array(row["embedding"], float)).all()
    ]
    expected = []
    for label, label_rows in group(valid_rows, "label").items():
        x = np.array([[1, *row["embedding"]] for row in label_rows])
        widths = np.sqrt((x * np.linalg.solve(np.eye(65) + x.T @ x, x.T).T).sum(axis=1))
        for row, width in zip(label_rows, widths, strict=True):
            expected.append({"vec_id": row["vec_id"], "label": label, "width": width})
    assert_same_rows(rows, expected)


def approx_reach(rows, data_dir):
    messages = run_reference_sql(data_dir, "addressed_messages")
    rollup_rows = [row | {"business_day": "ALL"} for row in messages]
    groups = group(messages + rollup_rows, "job_id", "business_day")
    assert sorted((row["job_id"], row["business_day"]) for row in rows) == sorted(
        groups
    )
    n_outliers = 0
    for row in rows:
        group_messages = groups[row["job_id"], row["business_day"]]
        n_users = len({message["user_id"] for message in group_messages})
        assert row["n_impressions"] == len(group_messages)
        assert row["n_users"] >= 1 and abs(row["n_users"] - n_users) <= max(
            0.15 * n_users, 3
        )
        n_outliers += abs(row["n_users"] - n_users) > max(0.05 * n_users, 2)
    assert n_outliers <= 0.01 * len(rows)


def shortfall_quantiles(rows, data_dir):
    errors = [
        row
        for row in run_reference_sql(data_dir, "pacing_errors")
        if row["shortfall"] is not None
    ]
    groups = group(errors, "ts", "iscons")
    assert sorted((row["ts"], row["iscons"]) for row in rows) == sorted(groups)
    for row in rows:
        values = [error["shortfall"] for error in groups[row["ts"], row["iscons"]]]
        assert row["n_jobs"] == len(values) and row["p05"] <= row["p50"] <= row["p95"]
        for name in ("p05", "p50", "p95"):
            assert_quantile(row[name], values, int(name[1:]) / 100, 0.01)


def feedback_delay_quantiles(rows, data_dir):
    messages = run_duckdb(
        data_dir, "FROM feedback WHERE job_id IS NOT NULL AND sent_at IS NOT NULL"
    )
    groups = group(messages, "job_id")
    assert sorted(row["job_id"] for row in rows) == sorted(groups)
    for row in rows:
        deltas = (
            parse_timestamp(message["ts"]) - message["sent_at"]
            for message in groups[row["job_id"]]
        )
        delays = [math.floor(delta.total_seconds()) for delta in deltas]
        assert row["n_rows"] == len(delays) and row["max_delay"] == max(delays)
        assert row["n_negative"] == sum(delay < 0 for delay in delays)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name in ("p50", "p90", "p99"):
            assert_quantile(row[name], delays, int(name[1:]) / 100, 0.002)


def feature_drift(rows, data_dir):
    batches = sorted(group(run_reference_sql(data_dir, "valid_feedback"), "ts").items())
    expected = []
    for name in ("f1", "f2"):
        baseline = np.array([])
        for ts, messages in batches:
            values = np.array([row[name] for row in messages])
            has_variance = len(set(baseline)) > 1
            expected.append(
                {
                    "ts": ts,
                    "feature_name": name,
                    "n_rows": len(values),
                    "mean_value": values.mean(),
                    "std_value": values.std(),
                    "min_value": values.min(),
                    "max_value": values.max(),
                    "shift": (
                        (values.mean() - baseline.mean()) / baseline.std()
                        if has_variance
                        else None
                    ),
                }
            )
            baseline = np.concatenate([baseline, values])
    assert_same_rows(rows, expected)


def _split_train_test(data_dir):
    messages = run_reference_sql(data_dir, "valid_feedback")
    train = [row for row in messages if row["ts"] <= TRAIN_THROUGH]
    return train, [row for row in messages if row["ts"] > TRAIN_THROUGH]


def ridge_search(rows, data_dir):
    train, test = _split_train_test(data_dir)
    pooled = fit_ridge(train)
    train_by_arm = group(train, "template_id")
    errors = Counter()
    for arm, messages in group(test, "template_id").items():
        x, r = build_design_matrix(messages)
        arm_train = [] if arm in (None, "ALL") else train_by_arm.get(arm, [])
        for penalty in (1, 10, 100, 1000, 10000):
            theta = fit_ridge(arm_train, penalty, pooled) if arm_train else pooled
            errors[penalty] += ((r - x @ theta) ** 2).sum() / len(test)
    best_penalty = min(errors, key=errors.get, default=None)
    expected = [
        {
            "penalty": penalty,
            "n_test": len(test),
            "mse": error,
            "best": penalty == best_penalty,
        }
        for penalty, error in errors.items()
    ]
    assert_same_rows(rows, expected)


def click_prediction(rows, data_dir):
    train, test = _split_train_test(data_dir)
    assert Counter(
        (row["impression_id"], row["template_id"], row["clicked"]) for row in rows
    ) == (
        Counter(
            (row["impression_id"], row["template_id"], row["r"] == 1) for row in test
        )
    )
    assert all(0 < row["p_click"] < 1 for row in rows)
    x, r = build_design_matrix(test)
    baseline = np.clip(x @ fit_ridge(train), 0.01, 0.99)
    loss = -sum(
        math.log(row["p_click"] if row["clicked"] else 1 - row["p_click"])
        for row in rows
    )
    max_loss_ratio = 1 if len(test) >= 5000 else 1.05
    assert (
        loss <= -max_loss_ratio * np.log(np.where(r == 1, baseline, 1 - baseline)).sum()
    )


def linucb_discounted(rows, data_dir):
    (latest,) = run_duckdb(data_dir, "SELECT max(ts) AS ts FROM feedback")
    expected = []
    for arm, messages in group_by_model(
        run_reference_sql(data_dir, "valid_feedback")
    ).items():
        x, r = build_design_matrix(messages)
        ages = [
            (parse_timestamp(latest["ts"]) - parse_timestamp(row["ts"])).total_seconds()
            for row in messages
        ]
        w = 0.5 ** (np.array(ages) / 86400)
        theta = np.linalg.solve(np.eye(3) + (x.T * w) @ x, x.T @ (w * r))
        fitted = {f"theta{i}": value for i, value in enumerate(theta)}
        expected.append({"template_id": arm, "weight": w.sum()} | fitted)
    assert_same_rows(rows, expected)


def assert_logistic_optimum(rows, messages):
    messages_by_model = group_by_model(messages)
    assert sorted(row["template_id"] for row in rows) == sorted(messages_by_model)
    for row in rows:
        x, r = build_design_matrix(messages_by_model[row["template_id"]])
        w = np.array([row["w0"], row["w1"], row["w2"]])
        z = x @ w
        p = np.exp(-np.logaddexp(0, -z))
        newton_step = np.linalg.solve(
            np.eye(3) + (x.T * p * (1 - p)) @ x, w + x.T @ (p - r)
        )
        assert row["n_rows"] == len(r)
        assert np.abs(newton_step).max() < 1e-6
        objective = w @ w / 2 + (np.logaddexp(0, z) - r * z).sum()
        assert row["objective"] == pytest.approx(objective, rel=1e-9, abs=1e-7)


def logistic_click_models(rows, data_dir):
    assert_logistic_optimum(rows, run_reference_sql(data_dir, "valid_feedback"))


def template_effects(rows, data_dir):
    messages = run_duckdb(data_dir, "FROM feedback WHERE contains(template_id, ':')")
    effects = {(row["side"], row["name"]): row["effect"] for row in rows}
    base_rate = sum(row["is_clicked"] == 1 for row in messages) / max(len(messages), 1)
    counts, partial_residuals = Counter(), Counter()
    for message in messages:
        keys = list(
            zip(("main", "sub"), message["template_id"].split(":", 1), strict=True)
        )
        residual = (
            (message["is_clicked"] == 1) - base_rate - sum(effects[key] for key in keys)
        )
        for key in keys:
            counts[key] += 1
            partial_residuals[key] += residual + effects[key]
    assert len(rows) == len(counts)
    for row in rows:
        key = row["side"], row["name"]
        assert row["n_rows"] == counts[key] and row["base_rate"] == pytest.approx(
            base_rate
        )
        assert abs(row["effect"] - partial_residuals[key] / (counts[key] + 100)) <= 1e-5


def load_text_models(data_dir, table, before="9", dim=3):
    """Return the timestamp of the latest snapshot before ``before``, and its A, b and theta by arm."""
    snapshots = group(run_duckdb(data_dir, f"FROM {table} WHERE ts < '{before}'"), "ts")
    ts = max(snapshots, default="")
    return ts, {
        row["template_id"]: (
            vector(row["param_a"], dim * dim).reshape(dim, dim),
            vector(row["param_b"], dim),
            vector(row["param_theta"], dim),
        )
        for row in snapshots.get(ts, [])
    }


def get_prior(models, arm, dim):
    pooled = models["ALL"][2] if "ALL" in models else np.zeros(dim)
    is_trained = arm in models and not np.array_equal(models[arm][0], np.eye(dim))
    return models[arm] if is_trained else (np.eye(dim), pooled, pooled)


def contexts(messages, dim):
    parsed = ((message, vector(message["feature"], dim - 1)) for message in messages)
    return [
        (message, np.append(1, features))
        for message, features in parsed
        if features is not None
    ]


def update_models(models, listings, messages, dim=3):
    updated, samples = {}, contexts(messages, dim)
    for arm in {"ALL", *(listing["template_id"] for listing in listings)}:
        a, b, _ = get_prior(models, arm, dim)
        for message, x in samples:
            if arm in ("ALL", message["template_id"]):
                a = a + np.outer(x, x)
                b = b + x * (message["is_clicked"] == 1)
        updated[arm] = a, b, np.linalg.solve(a, b)
    return updated


def build_model_history(data_dir, is_due):
    """Return the last snapshot before the restart tick, plus one update per due catalog version."""
    ts, models = load_text_models(data_dir, "linucb_state", RESTART_TICK)
    history, feedback = {ts: models}, run_duckdb(data_dir, "FROM feedback")
    listings_by_version = group(run_reference_sql(data_dir, "listed_arms"), "ts")
    for version in sorted(group(run_duckdb(data_dir, "FROM template_catalog"), "ts")):
        if version > ts and is_due(version):
            pending = [message for message in feedback if ts < message["ts"] <= version]
            ts, models = version, update_models(
                models, listings_by_version.get(version, []), pending
            )
            history[ts] = models
    return history


def select_best_arm(models, listings, x, alpha):
    """Return ``(score, arm, mean)`` for the listed arm with the highest UCB score."""
    scored_arms = []
    for arm in sorted(listing["template_id"] for listing in listings):
        a, _, theta = get_prior(models, arm, len(x))
        width = math.sqrt(max(x @ np.linalg.solve(a, x), 0))
        scored_arms.append((theta @ x + alpha * width, arm, theta @ x))
    return max(scored_arms, key=lambda scored_arm: scored_arm[0])


def build_listings_lookup(data_dir):
    """Build a lookup of a message's listings in the latest catalog version before its batch."""
    versions = group(run_duckdb(data_dir, "FROM template_catalog"), "ts")
    listings_by_key = group(run_reference_sql(data_dir, "listed_arms"), "ts", "job_id")

    def get_listings(message):
        version = max(
            (version for version in versions if version < message["ts"]), default=None
        )
        return (
            []
            if message["job_id"] is None
            else listings_by_key.get((version, message["job_id"]), [])
        )

    return get_listings


def compute_wide_update(data_dir, dim=13):
    batches = group(
        run_duckdb(data_dir, f"FROM wide_feedback WHERE ts <= '{MODEL_TICK}'"), "ts"
    )
    return update_models(
        load_text_models(data_dir, "wide_state", MODEL_TICK, dim)[1],
        group(run_reference_sql(data_dir, "listed_arms"), "ts").get(MODEL_TICK, []),
        batches.get(max(batches, default=None), []),
        dim,
    )


def linucb_wide_update(rows, data_dir):
    expected = [
        dict(
            template_id=arm,
            i=i,
            j=j,
            a=a[i, j],
            inv=entry,
            b=b[i],
            theta=theta[i],
            ts=MODEL_TICK,
        )
        for arm, (a, b, theta) in compute_wide_update(data_dir).items()
        for (i, j), entry in np.ndenumerate(np.linalg.inv(a))
    ]
    assert_same_rows(rows, expected)


def build_wide_history(data_dir, seed_before, dim=13):
    """Return the last wide snapshot before ``seed_before``, plus one update per later catalog version."""
    ts, models = load_text_models(data_dir, "wide_state", seed_before, dim)
    feedback = run_duckdb(data_dir, "FROM wide_feedback")
    listings_by_version = group(run_reference_sql(data_dir, "listed_arms"), "ts")
    history = {ts: models}
    for version in sorted(group(run_duckdb(data_dir, "FROM template_catalog"), "ts")):
        if version > ts:
            pending = [message for message in feedback if ts < message["ts"] <= version]
            ts, models = version, update_models(
                models, listings_by_version.get(version, []), pending, dim
            )
            history[ts] = models
    return history


def coefficients(history, timestamps):
    return [
        dict(ts=ts, template_id=arm, a00=a[0, 0], i=i, theta=entry)
        for ts in timestamps
        for arm, (a, _, theta) in history[ts].items()
        for i, entry in enumerate(theta)
    ]


def linucb_wide_catch_up(rows, data_dir):
    tick = "20241103090000"
    history = build_wide_history(data_dir, tick)
    assert_same_rows(
        rows, coefficients(history, [max(ts for ts in history if ts <= tick)])
    )


def linucb_wide_backfill(rows, data_dir, after="20241102090000", dim=13):
    history = build_wide_history(data_dir, f"{after}0", dim)
    assert_same_rows(rows, coefficients(history, list(history)[1:]))


def linucb_wide_stream(rows, data_dir, dim=13):
    history = build_wide_history(data_dir, "9", dim)
    assert_same_rows(rows, coefficients(history, list(history)[1:][-1:]))


def load_wide_messages(data_dir, dim):
    samples = contexts(run_duckdb(data_dir, "FROM wide_feedback"), dim)
    return [
        message | {"x": x, "r": message["is_clicked"] == 1} for message, x in samples
    ]


def fit_wide_ridge(messages, penalty, prior_mean):
    a = penalty * np.eye(len(prior_mean))
    b = penalty * prior_mean
    for message in messages:
        weighted = message.get("w", 1) * message["x"]
        a = a + np.outer(weighted, message["x"])
        b = b + weighted * message["r"]
    return np.linalg.solve(a, b) if messages else prior_mean


def wide_ridge_search(rows, data_dir, dim=13):
    messages = load_wide_messages(data_dir, dim)
    errors = Counter()
    train = group_by_model(
        [message for message in messages if message["ts"] <= MODEL_TICK]
    )
    test = [message for message in messages if message["ts"] > MODEL_TICK]
    pooled = fit_wide_ridge(train.pop("ALL"), 1, np.zeros(dim))
    for arm, arm_test in group(test, "template_id").items():
        for penalty in (1, 10, 100, 1000, 10000):
            theta = fit_wide_ridge(train.get(arm, []), penalty, pooled)
            errors[penalty] += sum(
                (row["r"] - row["x"] @ theta) ** 2 for row in arm_test
            ) / len(test)
    best_penalty = min(errors, key=errors.get, default=None)
    expected = [
        {
            "penalty": penalty,
            "n_test": len(test),
            "mse": error,
            "best": penalty == best_penalty,
        }
        for penalty, error in errors.items()
    ]
    assert_same_rows(rows, expected)


def linucb_wide_discounted(rows, data_dir, dim=13):
    (latest,) = run_duckdb(data_dir, "SELECT max(ts) AS ts FROM wide_feedback")
    discounted = [
        message
        | {
            "w": 0.5
            ** (
                (
                    parse_timestamp(latest["ts"]) - parse_timestamp(message["ts"])
                ).total_seconds()
                / 86400
            )
        }
        for message in load_wide_messages(data_dir, dim)
    ]
    expected = [
        dict(
            template_id=arm,
            weight=float(sum(row["w"] for row in arm_messages)),
            i=i,
            theta=entry,
        )
        for arm, arm_messages in group_by_model(discounted).items()
        for i, entry in enumerate(fit_wide_ridge(arm_messages, 1, np.zeros(dim)))
    ]
    assert_same_rows(rows, expected)


def wide_outer_products(rows, data_dir):
    actual = Counter(
        (
            row["impression_id"],
            row["template_id"],
            *vector(row["a"], 91),
            *vector(row["b"], 13),
        )
        for row in rows
    )
    assert actual == Counter(
        (
            message["impression_id"],
            message["template_id"],
            *np.outer(x, x)[np.triu_indices(13)],
        )
        + tuple(x * (message["is_clicked"] == 1))
        for message, x in contexts(run_duckdb(data_dir, "FROM wide_feedback"), 13)
    )


def load_randomised_messages(data_dir, after, dim):
    """Return ``(message, context, listings)`` for each valid message in batches after ``after``."""
    query = f"FROM wide_feedback WHERE ts > '{after or 9}' AND propensity > 0 AND propensity <= 1"
    get_listings = build_listings_lookup(data_dir)
    messages = contexts(run_duckdb(data_dir, query), dim)
    return [
        (message, x, get_listings(message))
        for message, x in messages
        if get_listings(message)
    ]


def standard_error(values):
    return values.std(ddof=1) / math.sqrt(len(values)) if len(values) > 1 else None


def model_promotion(rows, data_dir):
    old_ts, old_models = load_text_models(data_dir, "wide_state", MODEL_TICK, 13)
    new_models = compute_wide_update(data_dir)
    outcomes = defaultdict(list)
    for message, x, listings in load_randomised_messages(
        data_dir, old_ts and MODEL_TICK, 13
    ):
        selections = [
            select_best_arm(models, listings, x, 0.2)[1:]
            for models in (old_models, new_models)
        ]
        r, weight = message["is_clicked"] == 1, 1 / message["propensity"]
        estimates = [
            m + (arm == message["template_id"]) * weight * (r - m)
            for arm, m in selections
        ]
        for campaign in (str(message["job_id"]), "ALL"):
            outcomes[campaign].append(
                (selections[0][0] != selections[1][0], *estimates)
            )
    expected = {}
    for campaign, campaign_outcomes in outcomes.items():
        changed, old_dr, new_dr = np.array(campaign_outcomes, float).T
        expected[campaign] = {
            "campaign": campaign,
            "n_rows": len(campaign_outcomes),
            "n_changed": int(changed.sum()),
            "old_dr": old_dr.mean(),
            "new_dr": new_dr.mean(),
            "gain": (new_dr - old_dr).mean(),
            "gain_se": standard_error(new_dr - old_dr),
        }
    gain, gain_se = (
        itemgetter("gain", "gain_se")(expected["ALL"]) if expected else (0, None)
    )
    published_ts = (
        old_ts if gain_se is not None and gain < -1.96 * gain_se else MODEL_TICK
    )
    assert_same_rows(
        rows, [row | {"published_ts": published_ts} for row in expected.values()]
    )


def policy_value(rows, data_dir, dim=13):
    ts, models = load_text_models(data_dir, "wide_state", dim=dim)
    outcomes = defaultdict(list)
    for message, x, listings in load_randomised_messages(data_dir, ts, dim):
        for policy, alpha in {"greedy": 0, "mild": 0.2, "bold": 1}.items():
            _, arm, mean = select_best_arm(models, listings, x, alpha)
            weight = (arm == message["template_id"]) / message["propensity"]
            for campaign in (str(message["job_id"]), "ALL"):
                outcomes[policy, campaign].append(
                    (weight, message["is_clicked"] == 1, mean)
                )
    expected = []
    for (policy, campaign), campaign_outcomes in outcomes.items():
        w, r, m = np.array(campaign_outcomes, float).T
        dr = m + w * (r - m)
        expected.append(
            {
                "policy": policy,
                "campaign": campaign,
                "n_rows": len(campaign_outcomes),
                "ips": (w * r).mean(),
                "snips": w @ r / w.sum() if w.any() else None,
                "dr": dr.mean(),
                "dr_se": standard_error(dr),
                "effective_rows": w.sum() ** 2 / (w @ w) if w.any() else None,
            }
        )
    assert_same_rows(rows, expected)


def build_controller_history(data_dir, controller):
    """Group controller rows by timestamp: stored before the restart tick, recomputed from it onward."""
    recomputed = [
        row
        for row in run_reference_sql(data_dir, "pacing_restart")
        if row["controller"] == controller
    ]
    return group(
        run_duckdb(data_dir, f"FROM {controller}_state WHERE ts < '{RESTART_TICK}'")
        + recomputed,
        "ts",
    )


def scheduled_refresh(rows, data_dir):
    def summarize_retained(table, cutoff, snapshots):
        columns = ("state_table", "ts", "n_rows", "total", "pooled_a00")
        return [
            dict(
                zip(
                    columns,
                    (table, ts, len(values), float(sum(values)), pooled),
                    strict=True,
                )
            )
            for ts, (values, pooled) in snapshots.items()
            if ts >= cutoff or ts == max(snapshots)
        ]

    expected = []
    for controller in ("pid", "knapsack"):
        history = build_controller_history(data_dir, controller).items()
        duals = {
            ts: ([row["dual"] or 0 for row in snapshot], None)
            for ts, snapshot in history
        }
        expected += summarize_retained(f"{controller}_state", "20241029210000", duals)
    history = {
        ts: models
        for ts, models in build_model_history(data_dir, RESTART_TICK.__le__).items()
        if ts
    }
    for row in run_duckdb(
        data_dir, f"SELECT DISTINCT ts FROM linucb_state WHERE ts < '{RESTART_TICK}'"
    ):
        history[row["ts"]] = load_text_models(
            data_dir, "linucb_state", f"{row['ts']}0"
        )[1]
    thetas = {
        ts: (
            [model[2][0] for model in models.values()],
            models["ALL"][0][0, 0] if "ALL" in models else None,
        )
        for ts, models in history.items()
    }
    assert_same_rows(
        rows, expected + summarize_retained("linucb_state", "20241022210000", thetas)
    )


def serving_cycle(rows, data_dir):
    def get_active_snapshot(history):
        ts = max((ts for ts in history if ts <= RESTART_TICK), default=None)
        return ts, history.get(ts, [])

    model_ts, models = get_active_snapshot(
        build_model_history(data_dir, RESTART_TICK.__ge__)
    )
    price_ts, weights = get_active_snapshot(
        build_controller_history(data_dir, "knapsack")
    )
    pid = group(
        get_active_snapshot(build_controller_history(data_dir, "pid"))[1],
        "job_id",
        "iscons",
    )
    version, _ = get_active_snapshot(
        group(run_duckdb(data_dir, "FROM template_catalog"), "ts")
    )
    listings_by_key = group(run_reference_sql(data_dir, "listed_arms"), "ts", "job_id")
    duals = {(row["job_id"], row["iscons"]): row["dual"] for row in weights}
    offers = []
    for candidate, x in contexts(
        run_duckdb(data_dir, "FROM send_candidates WHERE user_id NOT NULL"), 3
    ):
        key = candidate["job_id"], candidate["iscons"]
        # An exhausted budget has weight 0, so its dual is exactly 1.
        if (duals.get(key) or 0) > 1 and (
            listings := listings_by_key.get((version, key[0]))
        ):
            score, arm, _ = select_best_arm(models, listings, x, 0.2)
            offers.append(
                {
                    name: candidate[name]
                    for name in ("user_id", "candidate_id", "job_id", "iscons")
                }
                | dict(template_id=arm, score=score, priority=score * duals[key])
                | dict(
                    pid_dual=pid.get(key, [{}])[0].get("dual"), knapsack_dual=duals[key]
                )
                | dict(model_ts=model_ts, price_ts=price_ts)
            )
    by_user = group(
        (offer for offer in offers if offer["score"] > 0), "user_id"
    ).values()
    best_offers = [
        min(user_offers, key=lambda row: (-row["priority"], row["candidate_id"]))
        for user_offers in by_user
    ]
    assert_same_rows(rows, best_offers)

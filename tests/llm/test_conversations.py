"""Conversation repair tests. All chat turns are synthetic and most are deliberately corrupted."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from pacewright.llm import edit_search, queries
from pacewright.llm.conversations import ConversationRepair
from pacewright.llm.edit_search import DEFAULT_EDIT_COSTS, EditCosts
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.made_up import make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ALTERNATIVE_PRICES = [
    EditCosts(1, 50, 2, 0),
    EditCosts(9, 1, 5, 12),
    EditCosts(0, 1, 0, 0),
    EditCosts(2, 2, 2, 2),
]


def best_first_search(turns, edit_costs=DEFAULT_EDIT_COSTS):
    """Return the minimum cost, audit string and repaired turns for (role, text, fault) turns."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired_turns = heapq.heappop(queue)
        role_sequence = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if (
            not VALID_ROLE_PREFIX.fullmatch(role_sequence)
            or (position, role_sequence) in visited
        ):
            continue
        visited.add((position, role_sequence))
        if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(role_sequence):
            return cost, audit, repaired_turns
        transitions = [
            (edit_costs.insert, "I", 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        for role, text, fault in turns[position : position + 1]:
            transitions.append((edit_costs.delete, "D", 1, ()))
            if fault not in ("blank", "duplicate"):
                penalty = edit_costs.truncated * (fault == "truncated")
                transitions.append((penalty, "K", 1, ((role, text),)))
                for new_role in ("user", "assistant"):
                    transitions.append(
                        (edit_costs.rerole + penalty, "R", 1, ((new_role, text),))
                    )
        for step_cost, opcode, consumed, emitted in transitions:
            heapq.heappush(
                queue,
                (
                    cost + step_cost,
                    audit + opcode,
                    position + consumed,
                    repaired_turns + emitted,
                ),
            )


def reference_repair(rows, edit_costs=DEFAULT_EDIT_COSTS):
    """Return the expected report and repaired turns for (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    report = []
    repaired_rows = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns = []
        for _, _, role, text in sorted(conv_rows):
            stripped = text.strip(" \t\n\v\f\r")
            faults = {
                "blank": not stripped,
                "duplicate": any(earlier[:2] == (role, text) for earlier in turns),
                "truncated": not stripped.endswith((".", "!", "?")),
            }
            turns.append((role, text, next(filter(faults.get, faults), None)))
        cost, audit, repaired_turns = best_first_search(turns, edit_costs)
        turn_numbers = {turn for has_number, turn, _, _ in conv_rows if has_number}
        role_pairs = (first[0][:1] + second[0][:1] for first, second in pairwise(turns))
        report.append(
            {
                "conv_id": conv_id,
                "gaps": (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                **{name: sum(turn[2] == name for turn in turns) for name in faults},
                "illegal": sum(pair not in ("su", "ua", "au") for pair in role_pairs),
                "cost": cost,
                "audit": audit,
                "repaired_sha256": sha256(
                    "\n".join(map(":".join, repaired_turns)).encode()
                ).hexdigest(),
            }
        )
        repaired_rows += [
            {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
            for turn, (role, text) in enumerate(repaired_turns)
        ]
    return report, repaired_rows


def make_corrupted_rows():
    """Generate many short conversations and a duplicate-heavy one with a third of the rows."""
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "unknown",
        "tool",
        "User",
        "",
        None,
    ]

    def make_row(conv_id, n_turns):
        suffix = rng.choice([".", "?\v\f ", "!", ".", "", ".\xa0"])
        text = f"word{rng.randrange(2 * n_turns)}{suffix}"
        turn = rng.choice([None, *range(-1, 2 * n_turns)])
        return (
            conv_id,
            turn,
            rng.choice(roles),
            rng.choice([text] * 40 + EDGE_CASE_TEXTS),
        )

    sizes = {None: 4, 0: 90} | {conv_id: rng.randint(1, 9) for conv_id in range(1, 50)}
    rows = [
        make_row(conv_id, size) for conv_id, size in sizes.items() for _ in range(size)
    ]
    return (
        rows
        + rng.sample(rows, 20)
        + [(0, 7, "user", "Again.")] * 40
        + [(77, None, None, None)]
    )


@pytest.mark.parametrize("prices", [DEFAULT_EDIT_COSTS, *ALTERNATIVE_PRICES])
def test_min_cost_edits_match_reference_for_all_short_sequences(prices):
    fault_names = {"-": None, "T": "truncated", "B": "blank"}
    turn_codes = ["s-", "u-", "a-", "?-", "sT", "uT", "aT", "uB"]
    for sequence in (
        turns for n in range(5) for turns in product(turn_codes, repeat=n)
    ):
        edits = list(
            edit_search.find_min_cost_edits(
                "".join(sequence) + edit_search.END, prices=prices
            )
        )
        turns = [(role, "", fault_names[fault]) for role, fault in sequence]
        cost, audit, _ = best_first_search(turns, prices)
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == (
            cost,
            audit,
        )


def test_edit_search_stores_about_two_sqrt_n_cost_vectors():
    edit_iter = edit_search.find_min_cost_edits("u-aTa-" * 1200 + edit_search.END)
    peak_vectors = 0
    for _ in edit_iter:
        frame_locals = edit_iter.gi_frame.f_locals
        peak_vectors = max(
            peak_vectors,
            len(frame_locals["checkpoints"]) + len(frame_locals["vectors"]),
        )
    assert peak_vectors <= 2 * 61


def test_repair_matches_hand_computed_example(spark):
    roles = ("system", "assistant", "assistant", "user", "user", "user")
    texts = ("Be brief.", "Hello!", "Hello!", " ", "Why is", "Because.")
    rows = zip([1] * 6, (0, 2, 2, 3, 5, 6), roles, texts, strict=True)
    repair = ConversationRepair(make_df(spark, SCHEMA, rows))
    assert repair.report().first()[:8] == (1, 2, 1, 1, 1, 4, 17, "KIKDDKR")
    assert repair.turns().drop("conv_id").collect() == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "", "I", None),
        (2, "assistant", "Hello!", "K", 2),
        (3, "user", "Why is", "K", 5),
        (4, "assistant", "Because.", "R", 6),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("gathered_bytes", [2**30, 1000, 0])
def test_grouped_and_split_conversations_match_reference(spark, gathered_bytes):
    rows = make_corrupted_rows()
    turns_df = with_clashing_columns(make_df(spark, SCHEMA, rows)).selectExpr(
        "*", "0 AS conversation"
    )
    repair, (expected_report, expected_turns) = ConversationRepair(
        turns_df, gathered_bytes=gathered_bytes
    ), reference_repair(rows)
    assert_same_rows(collect_rows(repair.report()), expected_report)
    assert_same_rows(
        collect_rows(repair.turns().drop("edit", "original_turn")), expected_turns
    )


def test_custom_edit_costs_apply_to_grouped_and_split_conversations(spark):
    rows = make_corrupted_rows()
    edit_costs = ALTERNATIVE_PRICES[0]
    expected_report, _ = reference_repair(rows, edit_costs)
    assert not any("I" in row["audit"] for row in expected_report)
    repair = ConversationRepair(
        make_df(spark, SCHEMA, rows), prices=edit_costs, gathered_bytes=1000
    )
    assert_same_rows(collect_rows(repair.report()), expected_report)


def test_job_parses_edit_costs_from_string(spark, sample_dir):
    rows = queries.read_corpus(spark, sample_dir, "conversations").collect()
    expected_report, _ = reference_repair(rows, EditCosts(delete=1, insert=9))
    faults_df = queries.conversation_faults(
        spark, sample_dir, prices="insert=9,delete=1"
    )
    assert_same_rows(collect_rows(faults_df), expected_report)


@pytest.mark.parametrize(
    "prices", ["insert=0", "delete=-1", "delete", "keep=1", "insert=999999"]
)
def test_rejects_invalid_edit_costs(spark, sample_dir, prices):
    with pytest.raises(ValueError, match="price"):
        queries.repaired_conversations(spark, sample_dir, prices=prices)


def test_sample_matches_reference_with_single_shuffle(spark, sample_dir, capsys):
    conversations_df = queries.read_corpus(spark, sample_dir, "conversations")
    expected_report, expected_turns = reference_repair(conversations_df.collect())
    faults_df = queries.conversation_faults(spark, sample_dir)
    faults_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(collect_rows(faults_df), expected_report)
    turns_df = queries.repaired_conversations(spark, sample_dir)
    assert_same_rows(
        collect_rows(turns_df.drop("edit", "original_turn")), expected_turns
    )


def test_empty_input(spark):
    repair = ConversationRepair(make_df(spark, SCHEMA, []))
    assert repair.report().isEmpty() and repair.turns().isEmpty()
    expected_ids_df = make_df(spark, "id bigint", [(5,), (5,)])
    assert repair.report(expected_ids_df).collect() == [
        (5, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    ]

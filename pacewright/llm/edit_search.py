"""Find the minimum-cost edits that make a sequence of turns a valid dialogue, in O(sqrt(n)) memory.

A valid dialogue is either empty or an optional system turn followed by user/assistant pairs, and is
recognized by a four-state automaton. A backward pass computes each turn's cost-to-go vector, the
cost of finishing from each state, but only checkpoints one vector every sqrt(n) turns. The forward
pass recomputes the vectors one block at a time and picks the first optimal edit in ASCII order.

Each turn is encoded as two characters: the first letter of its role and its fault code. A *shape*
is the concatenated encoding of consecutive turns.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from math import inf, isqrt
from typing import NamedTuple

SOUND = "-"
BLANK = "B"
DUPLICATE = "D"
TRUNCATED = "T"
# End marker for a dialogue's shape. It can only be consumed in an accepting state.
END = "$$"

STATES = START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
ZERO_COSTS = (0, 0, 0, 0)

# Checkpoints are serialized as doubles, and sums over billions of turns must remain exact.
_MAX_EDIT_COST = 100_000

# Indexed by state: the expected role, and the next state once that role is consumed.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)

Costs = Sequence[float]


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for retaining a ``truncated`` turn. Keeping is free."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def check(self) -> None:
        """Validate that all costs are integers within range and the insertion cost is positive.

        Ties are detected by exact equality, and zero-cost insertions would cause an infinite loop.
        """
        if not all(
            isinstance(cost, int) and 0 <= cost <= _MAX_EDIT_COST for cost in self
        ):
            raise ValueError(
                f"prices have to be whole numbers from 0 to {_MAX_EDIT_COST}"
            )
        if not self.insert:
            raise ValueError("the price of an insertion has to be above 0")


DEFAULT_EDIT_COSTS = EditCosts()


class Edit(NamedTuple):
    """A Delete, Insert, Keep or Rerole edit, with its resulting state and the role it assigns."""

    letter: str
    cost: int
    state: int
    role: str | None = None


def compute_costs_to_go(
    shape: str, costs_after: Costs, prices: EditCosts = DEFAULT_EDIT_COSTS
) -> Costs:
    """Return each state's cost-to-go at the start of ``shape``, given the costs at its end."""
    for turn in reversed(_turns(shape)):
        costs_after = _backward_step(turn, costs_after, prices)
    return costs_after


def find_min_cost_edits(
    shape: str,
    state: int = START,
    costs_after: Costs = ZERO_COSTS,
    prices: EditCosts = DEFAULT_EDIT_COSTS,
) -> Iterator[Edit]:
    """Yield the minimum-cost edits from ``state``, breaking ties lexicographically by edit code."""
    block_width = 2 * (isqrt(len(shape) // 2) + 1)
    block_starts = range(0, len(shape), block_width)
    checkpoints = [costs_after]
    for start in reversed(block_starts[1:]):
        checkpoints.append(
            compute_costs_to_go(
                shape[start : start + block_width], checkpoints[-1], prices
            )
        )

    for start in block_starts:
        turns = _turns(shape[start : start + block_width])
        cost_stack = [checkpoints.pop()]
        for turn in reversed(turns):
            cost_stack.append(_backward_step(turn, cost_stack[-1], prices))
        for turn in turns:
            current_costs, inserting = cost_stack.pop(), True
            while inserting:
                edit = _first_optimal_edit(
                    _get_candidate_edits(turn, state, prices),
                    current_costs[state],
                    current_costs,
                    cost_stack[-1],
                )
                state, inserting = edit.state, edit.letter == "I"
                yield edit


def _turns(shape: str) -> list[str]:
    return [shape[i : i + 2] for i in range(0, len(shape), 2)]


def _first_optimal_edit(
    edits: Sequence[Edit], min_cost: float, current_costs: Costs, costs_after: Costs
) -> Edit:
    return next(
        e
        for e in edits
        if e.cost + (current_costs if e.letter == "I" else costs_after)[e.state]
        == min_cost
    )


def _backward_step(turn: str, costs_after: Costs, prices: EditCosts) -> Costs:
    costs = [
        min(
            (e.cost + costs_after[e.state] for e in edits if e.letter != "I"),
            default=inf,
        )
        for edits in (_get_candidate_edits(turn, state, prices) for state in STATES)
    ]
    # Two passes are enough: a third insertion would return to the state reached by the first.
    for _ in range(2):
        costs = [
            min(costs[state], prices.insert + costs[_NEXT_STATE[state]])
            for state in STATES
        ]
    return costs


@cache
def _get_candidate_edits(turn: str, state: int, prices: EditCosts) -> tuple[Edit, ...]:
    """Return the edits allowed for ``turn`` in ``state``, ordered by edit code."""
    insert = Edit("I", prices.insert, _NEXT_STATE[state], _EXPECTED_ROLE[state])
    if turn == END:
        return (
            (Edit("", 0, state),) if state in (START, _AFTER_ASSISTANT) else (insert,)
        )
    role_initial, fault = turn
    edits = (Edit("D", prices.delete, state), insert)
    if fault in (BLANK, DUPLICATE):
        return edits
    keep_cost = prices.truncated if fault == TRUNCATED else 0
    if role_initial == _EXPECTED_ROLE[state][0]:
        return *edits, Edit("K", keep_cost, _NEXT_STATE[state])
    if role_initial == "s" and state == START:
        edits += (Edit("K", keep_cost, _AFTER_SYSTEM),)
    return *edits, Edit(
        "R", prices.rerole + keep_cost, _NEXT_STATE[state], _EXPECTED_ROLE[state]
    )

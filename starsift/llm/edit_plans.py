"""Minimum-cost edits that make a conversation's roles match `(s?(ua)+)?`, using run-length dynamic programming.

Each row is encoded as one symbol: `s`, `u`, `a` or `o` for its role, in upper case if its text is truncated, or `x` if
it must be deleted. Each symbol has a matrix of transition costs between the grammar's four states, and matrices compose
by the min-plus product. A run of equal symbols is split into power-of-two segments, one per set bit of its length, each
with a cached matrix power. The edits within a segment are then reconstructed by recursive halving. Choices depend only
on cost differences, which take few distinct values, so the halves are memoised as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, reduce
from itertools import count
from operator import add
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
UNUSABLE, OTHER_ROLE = "xo"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the expected role and the next state, and the roles still needed to reach an accepting state.
_EXPECTED_TRANSITIONS = (
    ("u", AFTER_USER),
    ("u", AFTER_USER),
    ("a", AFTER_ASSISTANT),
    ("u", AFTER_USER),
)
_MISSING_ROLES = ("", "ua", "a", "")
_RUN_PATTERN = re.compile(r"(.)\1*+")

StateCosts = tuple[float, ...]
Matrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; `truncated` is a penalty for each truncated text not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every cost must be at least 1.")

    @property
    def closing(self) -> StateCosts:
        """The cost of ending the conversation in each state."""
        return tuple(self.insert * len(roles) for roles in _MISSING_ROLES)


class EditPlan(NamedTuple):
    """A sequence of edits with its cost, the initials of the resulting turns' `roles`, and the final state."""

    cost: int
    edits: str
    roles: str
    state: int

    def then(self, other: EditPlan) -> EditPlan:
        return EditPlan(
            self.cost + other.cost,
            self.edits + other.edits,
            self.roles + other.roles,
            other.state,
        )

    def turns(self) -> list[tuple[int | None, str, str]]:
        """Return `(row index, edit, role)` for each resulting turn. The row index is None for inserted turns."""
        row_indices = count()
        indexed_edits = (
            (None if edit == INSERT else next(row_indices), edit) for edit in self.edits
        )
        return [
            (*turn, role)
            for turn, role in zip(
                (turn for turn in indexed_edits if turn[1] != DELETE), self.roles
            )
        ]


class EditPlanner:
    """Plans edits for symbol sequences. `cost_to_go` is the cost of the rest of the conversation from each state."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._power, self._before, self._unrolled = map(
            cache, (self._power, self._before, self._unrolled)
        )

    def transition(self, symbols: str) -> Matrix:
        """Return the minimum cost of consuming one or more symbols, for every pair of start and end states."""
        return reduce(
            _min_plus_product,
            (self._power(*segment) for segment in _decompose_runs(symbols)),
        )

    def plan(
        self, symbols: str, state: int = START, cost_to_go: StateCosts | None = None
    ) -> EditPlan:
        """Return the cheapest plan, breaking ties alphabetically. Without `cost_to_go`, the conversation ends here."""
        segments = list(_decompose_runs(symbols))
        cost_stack = [cost_to_go or self._costs.closing]
        for segment in reversed(segments[1:]):
            cost_stack.append(self._before(*segment, cost_stack[-1]))
        plan = EditPlan(0, "", "", state)
        for segment in segments:
            plan = plan.then(self._unrolled(*segment, plan.state, cost_stack.pop()))
        while not cost_to_go and _MISSING_ROLES[plan.state]:
            plan = plan.then(
                EditPlan(self._costs.insert, INSERT, *_EXPECTED_TRANSITIONS[plan.state])
            )
        return plan

    def _power(self, symbol: str, exponent: int) -> Matrix:
        if exponent:
            return _min_plus_product(*[self._power(symbol, exponent - 1)] * 2)
        matrix = [[math.inf for _ in STATES] for _ in STATES]
        for state in STATES:
            for choice in self._choices(symbol, state):
                matrix[state][choice.state] = min(
                    matrix[state][choice.state], choice.cost
                )
        return matrix

    def _before(self, symbol: str, exponent: int, cost_to_go: StateCosts) -> StateCosts:
        return propagate_costs_backward(self._power(symbol, exponent), cost_to_go)

    def _unrolled(
        self, symbol: str, exponent: int, state: int, cost_to_go: StateCosts
    ) -> EditPlan:
        if not exponent:
            return min(
                self._choices(symbol, state),
                key=lambda plan: (plan.cost + cost_to_go[plan.state], plan.edits),
            )
        first_half = self._unrolled(
            symbol, exponent - 1, state, self._before(symbol, exponent - 1, cost_to_go)
        )
        return first_half.then(
            self._unrolled(symbol, exponent - 1, first_half.state, cost_to_go)
        )

    def _choices(self, symbol: str, state: int) -> Iterator[EditPlan]:
        """Yield every plan for one row, preceded by at most one insertion; a pair can always be deferred to the end."""
        costs = self._costs
        truncation_penalty = costs.truncated * symbol.isupper()
        for prefix in (
            EditPlan(0, "", "", state),
            EditPlan(costs.insert, INSERT, *_EXPECTED_TRANSITIONS[state]),
        ):
            expected_role, next_state = _EXPECTED_TRANSITIONS[prefix.state]
            yield prefix.then(EditPlan(costs.delete, DELETE, "", prefix.state))
            if symbol.lower() == expected_role:
                yield prefix.then(
                    EditPlan(truncation_penalty, KEEP, expected_role, next_state)
                )
            elif symbol != UNUSABLE:
                yield prefix.then(
                    EditPlan(
                        truncation_penalty + costs.rerole,
                        REROLE,
                        expected_role,
                        next_state,
                    )
                )
        if symbol.lower() == "s" and state == START:
            yield EditPlan(truncation_penalty, KEEP, "s", AFTER_SYSTEM)


def propagate_costs_backward(transition: Matrix, cost_to_go: StateCosts) -> StateCosts:
    """Return the cost-to-go from each state before `transition`, normalised so that the minimum is zero."""
    totals = [min(map(add, row, cost_to_go)) for row in transition]
    return tuple(total - min(totals) for total in totals)


def _decompose_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run of equal symbols into power-of-two segments, yielding `(symbol, exponent)` for each."""
    for run in _RUN_PATTERN.finditer(symbols):
        length = run.end() - run.start()
        yield from (
            (run[1], exponent)
            for exponent in range(length.bit_length())
            if length >> exponent & 1
        )


def _min_plus_product(left: Matrix, right: Matrix) -> Matrix:
    return [[min(map(add, row, column)) for column in zip(*right)] for row in left]

"""Absorbing Markov chains as rows of `origin`, `target` and transition probability `chance`."""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle the solver by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_removal_probabilities(
    transitions: DataFrame, start: str, goal: str
) -> DataFrame:
    """Return the probability of reaching `goal` from `start`, with and without each `state`.

    Every path must end at the goal or another absorbing state. One sparse elimination yields
    `with_it` and `without_it` for all states, in time independent of path length. It runs in one
    task that holds only the distinct transitions, regardless of the underlying event count.
    """
    return transitions.groupBy().applyInPandas(
        lambda chain: _solve_chain(chain, start, goal),
        "state string, with_it double, without_it double",
    )


def _eliminate_states(chain: pd.DataFrame, start: str, goal: str) -> Iterator[tuple]:
    """Eliminate states, least connected first and `start` last, rerouting their transitions.

    Yields each state and its exit probability, then its direct goal probability and its outgoing
    and incoming transitions among the remaining states, all divided by the exit probability.
    Avoiding subtraction preserves precision for loops with a very small exit probability.
    """
    outgoing, incoming = (
        {state: defaultdict(float) for state in chain.origin} for _ in range(2)
    )
    goal_probs = defaultdict(float)
    absorption_probs = defaultdict(float)

    def add_transition(origin: str, target: str, prob: float) -> None:
        if origin != target:
            incoming[target][origin] = outgoing[origin][target] = (
                outgoing[origin][target] + prob
            )

    def priority(state: str) -> tuple:
        return state == start, len(outgoing[state]) * len(incoming[state]), state

    for origin, target, prob in sorted(zip(chain.origin, chain.target, chain.chance)):
        if target in outgoing:
            add_transition(origin, target, prob)
        else:
            absorption_probs[origin] += prob
            goal_probs[origin] += prob * (target == goal)

    queue = sorted(map(priority, outgoing))
    while queue:
        *_, state = entry = heapq.heappop(queue)
        if state not in outgoing or entry != priority(state):
            continue
        exit_prob = absorption_probs[state] + sum(outgoing[state].values())
        targets = {
            target: prob / exit_prob for target, prob in outgoing.pop(state).items()
        }
        origins = {
            origin: prob / exit_prob for origin, prob in incoming.pop(state).items()
        }
        for target in targets:
            del incoming[target][state]
        for origin, weight in origins.items():
            prob = outgoing[origin].pop(state)
            absorption_probs[origin] += weight * absorption_probs[state]
            goal_probs[origin] += weight * goal_probs[state]
            for target, target_prob in targets.items():
                add_transition(origin, target, prob * target_prob)
        for neighbour in {*origins, *targets}:
            heapq.heappush(queue, priority(neighbour))
        yield state, exit_prob, goal_probs[state] / exit_prob, targets, origins


def _solve_chain(chain: pd.DataFrame, start: str, goal: str) -> pd.DataFrame:
    """Back-substitute the eliminated states, computing only the expected `visits` each one needs.

    A path reaches a state with probability visits[start, state] / visits[state, state]. Removing
    the state subtracts the probability of reaching the goal through it.
    """
    goal_probs, start_visits, visits = {}, {}, {}
    for state, exit_prob, direct_prob, targets, origins in reversed(
        list(_eliminate_states(chain, start, goal))
    ):
        goal_probs[state] = direct_prob + sum(
            p * goal_probs[target] for target, p in targets.items()
        )
        inflow = sum(
            start_visits[origin] * weight for origin, weight in origins.items()
        )
        start_visits[state] = inflow + (state == start) / exit_prob
        for origin in origins:
            visits[state, origin] = sum(
                p * visits[via, origin] for via, p in targets.items()
            )
        for target in targets:
            visits[target, state] = sum(
                visits[target, via] * p for via, p in origins.items()
            )
        return_visits = sum(p * visits[target, state] for target, p in targets.items())
        visits[state, state] = 1 / exit_prob + return_visits

    base_prob = goal_probs.get(start, 0.0)
    losses = [
        start_visits[state] / visits[state, state] * goal_probs[state]
        for state in goal_probs
    ]
    removal_probs = [max(base_prob - loss, 0.0) for loss in losses]
    return pd.DataFrame(
        {"state": list(goal_probs), "with_it": base_prob, "without_it": removal_probs}
    )

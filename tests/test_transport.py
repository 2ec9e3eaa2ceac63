"""Rebalancing moves must be feasible and minimize the total distance."""

import itertools
from collections import Counter

import numpy as np
import pytest

from pedalpost.operators.transport import cheapest_moves
from pedalpost.queries.demand import STATION_DAILY_BALANCE_SQL
from pedalpost.queries.operations import rebalancing_plan
from pedalpost.queries.shared_sql import LANDMARKS_SQL, POINTS_SQL
from tests.support import run_sql, collect_sorted_rows


def test_move_cost_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(150):
        points, surpluses = rng.integers(4, size=(6, 2)) @ [1, 1j], rng.integers(
            -2, 3, size=6
        )
        smaller_side, larger_side = sorted(
            (points.repeat(np.maximum(sign * surpluses, 0)) for sign in (1, -1)),
            key=len,
        )
        min_cost = min(
            np.abs(smaller_side - assignment).sum()
            for assignment in itertools.permutations(larger_side, len(smaller_side))
        )
        moves = cheapest_moves(points, surpluses)
        assert sum(amount for _, _, amount in moves) == len(smaller_side)
        assert sum(
            amount * abs(points[src] - points[dst]) for src, dst, amount in moves
        ) == pytest.approx(min_cost)


def test_plan_maximizes_bikes_moved_per_landmark_within_terminal_balances(
    spark, data_dir
):
    balances_sql = f"""
        SELECT day, landmark, terminal, arrivals - departures FROM ({STATION_DAILY_BALANCE_SQL})
        JOIN ({LANDMARKS_SQL}) towns ON towns.station_id = terminal
        JOIN ({POINTS_SQL}) points ON points.station_id = terminal"""
    balances = Counter(
        {tuple(key): net for *key, net in run_sql(data_dir, balances_sql)}
    )
    moves = collect_sorted_rows(rebalancing_plan(spark, data_dir))
    assert len({move[:4] for move in moves}) == len(moves) > 0
    for day, landmark, src, dst, bike_count, _ in moves:
        assert (
            1
            <= bike_count
            <= min(balances[day, landmark, src], -balances[day, landmark, dst])
        )
        balances[day, landmark, src] -= bike_count
        balances[day, landmark, dst] += bike_count
    surplus_groups, deficit_groups = (
        {key[:2] for key, net in balances.items() if sign * net > 0} for sign in (1, -1)
    )
    assert not surplus_groups & deficit_groups

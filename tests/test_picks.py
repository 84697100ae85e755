"""Tests that pruning candidate players before joining them to games does not change the picks."""

import random
from datetime import date

import pytest

from rimcast.plans import picks
from tests.support.data import assert_same_rows, make_dataframe
from tests.support.plain_models import best_picks


@pytest.mark.parametrize("seed", [1, 2])
def test_top_picks_match_brute_force_for_any_impact(spark, seed):
    rng = random.Random(seed)
    impacts = dict(UP=0.2, DOWN=-0.3, REVERSED=-2.5, ZERO=-1.0, NEARLY_ZERO=-1 + 1e-8)
    projections = [
        dict(
            roster_id=roster_id,
            player=f"Player {rng.randrange(25)}",
            team=rng.choice("AB"),
        )
        | dict(pos="PG", blend=rng.randint(-6, 6) * 2.5)
        for roster_id in range(90)
    ]
    upcoming_games = [
        dict(
            team=team, game_date=date(2024, 1, day), opponent=opponent, at_home=at_home
        )
        for day, opponent in [
            *enumerate(impacts, start=1),
            (1, "REVERSED"),
            (4, "NEARLY_ZERO"),
        ]
        for team, at_home in (("A", True), ("A", False), ("B", True))
    ]
    ratings = [
        dict(pos_group="G", opponent=name, fantasy_impact=x)
        for name, x in impacts.items()
    ]
    player_game_pairs = [
        player
        | game
        | {"projection": player["blend"] * (1 + impacts[game["opponent"]])}
        for player in projections
        for game in upcoming_games
        if game["team"] == player["team"]
    ]
    result_df = picks.select_top_picks(
        *(
            make_dataframe(spark, rows)
            for rows in (projections, upcoming_games, ratings)
        ),
        k=4,
    )
    assert_same_rows(result_df, best_picks(player_game_pairs, 4))

"""Reference implementations of the modeling jobs, fitted per player on unaggregated rows."""

import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from functools import cache
from statistics import fmean, stdev

import numpy as np

from tests.support import plain_pages
from tests.support.data import rows_of, run_reference_sql

POINTS_FEATURES = ["mp", "fga", "fta", "fg3a"]
FEATURES = {
    "fantasy_plus": ["mp", "pts", "trb", "ast", "stl", "blk", "ft", "fg3", "ft"],
    "fantasy_minus": ["mp", "tov", "fga-fg", "fg3a-fg3", "fta-ft"],
    "pts": POINTS_FEATURES,
    "trb": ["mp", "orb", "drb"],
    "ast": ["mp", "ast"],
}
STATS = ("pts", "trb", "ast")


def mersenne_twister(seed):
    state = [seed]
    for i in range(1, 624):
        state.append((1812433253 * (state[-1] ^ state[-1] >> 30) + i) % 2**32)
    rng = random.Random()
    rng.setstate((3, (*state, 624), None))
    return rng


@cache
def held_out(n, percent=20):
    rng = mersenne_twister(42)
    indices = list(range(n))
    for i in range(n - 1, 0, -1):
        j = i + 1
        while j > i:
            j = rng.getrandbits(32) % 2 ** i.bit_length()
        indices[i], indices[j] = indices[j], indices[i]
    return set(indices[: -(-n * percent // 100)]) if n > 1 else set()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def filter_played_games(games):
    return [game for game in games if game["mp"] is not None]


def group_careers(games):
    return group_rows(
        sorted(games, key=lambda g: (g["game_date"], g["row_id"])), "player_name"
    )


def build_feature_matrix(games, features):
    def compute_feature(game, feature):
        base_column, *subtracted_columns = feature.split("-")
        return game[base_column] - sum(game[column] for column in subtracted_columns)

    return np.array(
        [[compute_feature(game, name) for name in features] for game in games],
        dtype=float,
    )


def fit(games, target):
    x = build_feature_matrix(games, FEATURES[target])
    y = build_feature_matrix(games, [target])[:, 0]
    x_shifted = x - x[0]
    slopes = np.linalg.lstsq(
        x_shifted - x_shifted.mean(axis=0), y - y.mean(), rcond=1e-11
    )[0]
    return float(y.mean() - x.mean(axis=0) @ slopes), slopes


def predict(model, games, target):
    return model[0] + build_feature_matrix(games, FEATURES[target]) @ model[1]


def split(games, percent=20):
    test_indices = held_out(len(games), percent)
    return [g for i, g in enumerate(games) if i not in test_indices], [
        games[i] for i in test_indices
    ]


def projection(games, measure, percent=20):
    if measure == "fantasy":
        plus, minus = (
            projection(games, f"fantasy_{component}", percent)
            for component in ("plus", "minus")
        )
        return plus - minus
    mean_prediction = predict(
        fit(split(games, percent)[0], measure), games, measure
    ).mean()
    return float(
        Decimal(f"{mean_prediction:.6f}").quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    )


def position_group(pos):
    return next((group for group in "GFC" if group in (pos or "").upper()), None)


def get_first_positions(rosters):
    return {
        row["player"]: row["pos"]
        for row in sorted(rosters, key=lambda r: -r["roster_id"])
    }


def mean_or_none(values):
    values = list(values)
    return fmean(values) if values else None


def _load_games_and_rosters(data_dir):
    return rows_of(data_dir, "player_games"), rows_of(data_dir, "rosters")


def _load_roster_careers(data_dir):
    games, rosters = _load_games_and_rosters(data_dir)
    careers = group_careers(filter_played_games(games))
    return [
        (row, careers[row["player"]]) for row in rosters if row["player"] in careers
    ]


def _get_roster_keys(roster_row):
    return {"roster_id": roster_row["roster_id"], "player": roster_row["player"]}


def training_split(data_dir):
    for name, games in group_careers(
        filter_played_games(rows_of(data_dir, "player_games"))
    ).items():
        test_indices = held_out(len(games))
        for i, game in enumerate(games):
            yield dict(
                row_id=game["row_id"],
                player_name=name,
                game_idx=i,
                held_out=i in test_indices,
            )


def _project_fantasy(games, percent=20):
    windows = {"proj_full": games, "proj_last10": games[-10:]}
    return {
        name: projection(w, "fantasy", percent) if w else None
        for name, w in windows.items()
    }


@cache
def fantasy_projections(data_dir):
    return [
        _get_roster_keys(roster_row) | _project_fantasy(games)
        for roster_row, games in _load_roster_careers(data_dir)
    ]


def _project_stats(games, percent=20):
    return {
        f"{stat}_{name}": projection(window, stat, percent)
        for name, window in (("full", games), ("last10", games[-10:]))
        for stat in STATS
    }


@cache
def stat_projections(data_dir):
    return [
        _get_roster_keys(roster_row) | _project_stats(games)
        for roster_row, games in _load_roster_careers(data_dir)
    ]


def stream_recent_projections(data_dir):
    for name, career in group_careers(
        filter_played_games(rows_of(data_dir, "player_games"))
    ).items():
        recent_games = career[-10:]
        yield {
            "player_name": name,
            "n_games": len(recent_games),
            "last_date": recent_games[-1]["game_date"],
            "fantasy_mean": fmean(game["fantasy"] for game in recent_games),
            "pts_last10": projection(recent_games, "pts"),
        }


def projections_incremental(data_dir):
    latest_date = max(
        (game["game_date"] for game in rows_of(data_dir, "player_games")), default=None
    )
    for row, (_, games) in zip(
        fantasy_projections(data_dir), _load_roster_careers(data_dir)
    ):
        is_new = [game["game_date"] == latest_date for game in games]
        yield row | {
            "action": (
                "inserted" if all(is_new) else "updated" if any(is_new) else "kept"
            )
        }


@cache
def blended_projections(data_dir):
    rows = []
    for roster_row, games in _load_roster_careers(data_dir):
        for measure in ("fantasy", *STATS):
            proj_full, proj_last10, proj_last5 = (
                projection(games[-k:], measure) for k in (len(games), 10, 5)
            )
            rows.append(
                dict(
                    roster_id=roster_row["roster_id"],
                    measure=measure,
                    player=roster_row["player"],
                )
                | dict(
                    proj_full=proj_full, proj_last10=proj_last10, proj_last5=proj_last5
                )
                | dict(blend=(proj_full + proj_last10 + 2 * proj_last5) / 4)
            )
    return rows


def kpi_refresh(data_dir):
    impact_columns = [
        f"{measure}_{suffix}"
        for suffix in ("mean", "impact")
        for measure in ("fantasy", *STATS)
    ]
    columns_by_table = {
        "player_deviations": ["fantasy_dev", "stats_dev"],
        "fantasy_projections": ["proj_full", "proj_last10"],
        "stat_projections": [
            f"{stat}_{window}" for window in ("full", "last10") for stat in STATS
        ],
        "team_impact": impact_columns,
    }
    model_jobs = {
        "fantasy_projections": fantasy_projections,
        "stat_projections": stat_projections,
    }
    for name, columns in columns_by_table.items():
        rows = (
            model_jobs[name](data_dir)
            if name in model_jobs
            else run_reference_sql(data_dir, name).to_pylist()
        )
        for column in columns:
            values = [abs(row[column]) for row in rows if row[column] is not None]
            yield dict(table_name=name, column_name=column, n_rows=len(rows)) | dict(
                n_values=len(values), abs_total=math.fsum(values)
            )


def _recent_fantasy_impact(history, rosters):
    rosters_by_player = group_rows(rosters, "player")
    scores_by_matchup = defaultdict(list)
    for daily_games in group_rows(history, "game_date").values():
        for game in sorted(daily_games, key=lambda g: (g["player_name"], g["row_id"]))[
            -45:
        ]:
            for roster_row in rosters_by_player.get(game["player_name"], []):
                if game["mp"] >= 25 and (group := position_group(roster_row["pos"])):
                    scores_by_matchup[group, game["opponent"]].append(game["fantasy"])
    means = {matchup: fmean(scores) for matchup, scores in scores_by_matchup.items()}
    baselines = {
        g: mean_or_none(m for (group, _), m in means.items() if group == g)
        for g in "GFC"
    }
    return {
        matchup: (m - baselines[matchup[0]]) / m for matchup, m in means.items() if m
    }


def _get_backtest_candidates(games, rosters):
    careers = group_careers(games)
    latest_date = max((game["game_date"] for game in games), default=None)
    matched = [
        (row, careers[row["player"]]) for row in rosters if row["player"] in careers
    ]
    return latest_date, [
        (row, c[:-1], c[-1]) for row, c in matched if c[-1]["game_date"] == latest_date
    ]


def _player_errors(games, rosters):
    history = [game for career in group_careers(games).values() for game in career[:-1]]
    impacts = _recent_fantasy_impact(history, rosters)
    positions = get_first_positions(rosters)
    for roster_row, prior_games, eval_game in _get_backtest_candidates(games, rosters)[
        1
    ]:
        group = {"PG": "G", "SG": "G", "SF": "F", "PF": "F"}.get(
            positions[roster_row["player"]], "C"
        )
        impact = impacts.get((group, eval_game["opponent"]))
        projections = _project_fantasy(prior_games, 15)
        status = (
            "no_history"
            if not prior_games
            else "no_impact" if impact is None else "scored"
        )
        adjusted_projection = None
        if status == "scored":
            adjusted_projection = (
                projections["proj_full"] + projections["proj_last10"] * 2 / 3
            ) * (1 + impact)
        yield (
            _get_roster_keys(roster_row)
            | dict(
                opponent=eval_game["opponent"],
                pos_group=group,
                **projections,
                fantasy_impact=impact,
            )
            | dict(
                projection=adjusted_projection,
                actual=eval_game["fantasy"],
                status=status,
            )
        )


def backtest_player_errors(data_dir):
    games, rosters = _load_games_and_rosters(data_dir)
    return _player_errors(filter_played_games(games), rosters)


def backtest_score(games, rosters):
    rows_by_status = group_rows(_player_errors(games, rosters), "status")
    scored_rows = rows_by_status.get("scored", [])
    return {
        "eval_date": max((game["game_date"] for game in games), default=None),
        "mae": mean_or_none(
            abs(row["projection"] - row["actual"]) for row in scored_rows
        ),
        "n_scored": len(scored_rows),
        "n_no_impact": len(rows_by_status.get("no_impact", [])),
    }


def backtest_mae(data_dir):
    games, rosters = _load_games_and_rosters(data_dir)
    return [backtest_score(filter_played_games(games), rosters)]


def evaluation_history(data_dir):
    games, rosters = _load_games_and_rosters(data_dir)
    game_dates = sorted({game["game_date"] for game in filter_played_games(games)})
    for cutoff_date in {(day.year, day.month): day for day in game_dates}.values():
        yield backtest_score(
            [
                game
                for game in filter_played_games(games)
                if game["game_date"] <= cutoff_date
            ],
            rosters,
        )


def backtest_stats_mae(data_dir):
    games, rosters = _load_games_and_rosters(data_dir)
    eval_date, candidates = _get_backtest_candidates(
        filter_played_games(games), rosters
    )
    scored = [
        (_project_stats(prior_games, 15), eval_game)
        for _, prior_games, eval_game in candidates
        if prior_games
    ]
    for stat in STATS:
        for window in ("full", "last10"):
            mae = mean_or_none(
                abs(projections[f"{stat}_{window}"] - eval_game[stat])
                for projections, eval_game in scored
            )
            yield dict(
                measure=stat,
                span=window,
                eval_date=eval_date,
                n_scored=len(scored),
                mae=mae,
            )


def daily_run(data_dir):
    counts = {
        "schedule_fetch_list": len(plain_pages.schedule_fetch_list(data_dir)),
        "game_fetch_list": len(plain_pages.game_fetch_list(data_dir)),
        "backtest_mae": backtest_mae(data_dir)[0]["n_scored"],
    }
    for stage_no, (stage, count) in enumerate(counts.items(), start=1):
        yield {"stage_no": stage_no, "stage": stage, "status": "ok", "n_items": count}


def _coefficient_of_variation(games, *columns):
    total = sum(game[column] for game in games for column in columns)
    if len(games) < 3 or total == 0:
        return None
    stdev_sum = sum(stdev(game[column] for game in games) for column in columns)
    return stdev_sum * len(games) / abs(total)


def numbered(rows, first, name):
    def sort_key(row):
        return [
            (value is not None, value)
            for value in (*map(row.get, first), *row.values())
        ]

    return [row | {name: i} for i, row in enumerate(sorted(rows, key=sort_key))]


def full_refresh(data_dir):
    careers = group_careers(
        numbered(plain_pages.build_game_log(data_dir), ["game_id", "team"], "row_id")
    )
    for roster_row in plain_pages.build_roster(data_dir):
        games = careers.get(roster_row["player"], [])
        yield (
            dict(
                team=roster_row["team"],
                player=roster_row["player"],
                pos=roster_row["pos"],
            )
            | dict(n_games=len(games))
            | dict(
                fantasy_dev=_coefficient_of_variation(games, "fantasy"),
                stats_dev=_coefficient_of_variation(games, *STATS),
            )
            | _project_fantasy(games)
        )


def _build_matchups(data_dir, measures):
    """Join each blended projection to the upcoming games of the player's team."""
    impacts = {
        (row["pos_group"], row["opponent"]): row
        for row in run_reference_sql(data_dir, "team_impact").to_pylist()
    }
    rosters_by_id = {row["roster_id"]: row for row in rows_of(data_dir, "rosters")}
    games_by_team = group_rows(plain_pages.team_next_games(data_dir), "team")
    for blend in blended_projections(data_dir):
        roster_row = rosters_by_id[blend["roster_id"]]
        measure = blend["measure"]
        group = position_group(roster_row["pos"])
        for game in (
            games_by_team.get(roster_row["team"], []) if measure in measures else []
        ):
            impact = impacts.get((group, game["opponent"]), {}).get(f"{measure}_impact")
            yield game["game_no"], {
                "roster_id": roster_row["roster_id"],
                "measure": measure,
                "player": roster_row["player"],
                "team": roster_row["team"],
                "game_date": game["game_date"],
                "opponent": game["opponent"],
                "pos_group": group,
                "blend": blend["blend"],
                "impact": impact,
                "projection": None if impact is None else blend["blend"] * (1 + impact),
            }


def next_game_projections(data_dir):
    return [
        row
        for game_no, row in _build_matchups(data_dir, ("fantasy", *STATS))
        if game_no == 1
    ]


def best_picks(matchups, k):
    for game_date, rows in group_rows(matchups, "game_date").items():
        rows.sort(
            key=lambda row: (
                -round(row["projection"], 6),
                row["roster_id"],
                row["opponent"],
            )
        )
        for rank, (row, *_) in enumerate(
            list(group_rows(rows, "player").values())[:k], start=1
        ):
            columns = ("roster_id", "player", "team", "opponent", "projection")
            yield {"game_date": game_date, "pick_no": rank} | {
                name: row[name] for name in columns
            }


def daily_top_picks(data_dir):
    availability = run_reference_sql(data_dir, "roster_availability").to_pylist()
    available_ids = {row["roster_id"] for row in availability if not row["is_out"]}
    matchups = (
        row
        for _, row in _build_matchups(data_dir, ["fantasy"])
        if row["roster_id"] in available_ids
    )
    return best_picks([row for row in matchups if row["projection"] is not None], 10)


def _coefficients(model):
    return {"intercept": model[0]} | {
        f"b_{name}": float(b) for name, b in zip(POINTS_FEATURES, model[1])
    }


def _zero_if_negligible(values):
    return {
        name: 0.0 if abs(value) < 1e-7 else float(value)
        for name, value in values.items()
    }


def points_model_coefficients(data_dir):
    for name, games in group_careers(
        filter_played_games(rows_of(data_dir, "player_games"))
    ).items():
        train = split(games)[0]
        coefficients = _zero_if_negligible(_coefficients(fit(train, "pts")))
        yield {"player_name": name, "n_train": len(train)} | coefficients


def model_holdout_errors(data_dir):
    for name, games in group_careers(
        filter_played_games(rows_of(data_dir, "player_games"))
    ).items():
        train, test = split(games)
        if test:
            actual = build_feature_matrix(test, ["pts"])[:, 0]
            errors = {
                "model_mae": np.abs(
                    predict(fit(train, "pts"), test, "pts") - actual
                ).mean(),
                "mean_mae": np.abs(
                    fmean(game["pts"] for game in train) - actual
                ).mean(),
            }
            split_sizes = {"n_train": len(train), "n_test": len(test)}
            yield {"player_name": name} | split_sizes | _zero_if_negligible(errors)


def position_points_model(data_dir):
    games, rosters = _load_games_and_rosters(data_dir)
    group_by_player = {
        name: position_group(pos) for name, pos in get_first_positions(rosters).items()
    }
    for group in "GFC":
        if rows := [
            game
            for game in filter_played_games(games)
            if group_by_player.get(game["player_name"]) == group
        ]:
            model = fit(rows, "pts")
            residuals = (
                predict(model, rows, "pts") - build_feature_matrix(rows, ["pts"])[:, 0]
            )
            rmse = math.sqrt((residuals**2).mean())
            yield {
                "pos_group": group,
                "n_rows": len(rows),
                **_coefficients(model),
                "rmse": rmse,
            }


def blend_weight_fit(data_dir):
    games = rows_of(data_dir, "player_games")
    latest_season = max((game["season"] for game in games), default=None)
    train, test = [], []
    for career in group_careers(games).values():
        scores = [game["fantasy"] for game in career]
        running_totals = np.cumsum(scores)
        for i in range(10, len(career)):
            row = [
                running_totals[i - 1] / i,
                *(fmean(scores[i - k : i]) for k in (10, 5)),
                scores[i],
            ]
            (test if career[i]["season"] == latest_season else train).append(row)
    train = np.reshape(train, (-1, 4))
    test = np.reshape(test, (-1, 4))
    weights = np.linalg.lstsq(train[:, :3], train[:, 3], rcond=1e-11)[0]
    return [
        dict(n_train=len(train), n_test=len(test))
        | dict(zip(("w_all", "w_last10", "w_last5"), weights.tolist()))
        | dict(mae_fitted=mean_or_none(np.abs(test @ [*weights, -1])))
        | dict(mae_fixed=mean_or_none(np.abs(test @ [0.25, 0.25, 0.5, -1])))
    ]


def schedule_strength(data_dir):
    ratings = run_reference_sql(data_dir, "team_impact").to_pylist()
    impacts = {(row["pos_group"], row["opponent"]): row for row in ratings}
    for team, games in group_rows(
        plain_pages.team_next_games(data_dir), "team"
    ).items():
        for group in "GFC":
            opponent_ratings = [
                impacts.get((group, game["opponent"]), {}) for game in games
            ]
            impacts_by_column = {
                column: [
                    row[column]
                    for row in opponent_ratings
                    if row.get(column) is not None
                ]
                for column in (f"{measure}_impact" for measure in ("fantasy", *STATS))
            }
            fantasy_impacts = impacts_by_column["fantasy_impact"]
            yield (
                dict(
                    team=team,
                    pos_group=group,
                    n_games=len(games),
                    n_rated=len(fantasy_impacts),
                )
                | dict(n_soft=sum(impact > 0 for impact in fantasy_impacts))
                | {
                    column: mean_or_none(values)
                    for column, values in impacts_by_column.items()
                }
            )


def consolidated_game_log(data_dir):
    rows_by_source = {
        "log": rows_of(data_dir, "player_games"),
        "feed": run_reference_sql(data_dir, "feed_game_log").to_pylist(),
        "pages": plain_pages.build_game_log(data_dir),
    }
    preferred_source = {
        row["game_id"]: source
        for source, rows in rows_by_source.items()
        for row in rows
    }
    merged_rows = [
        row | {"source": source}
        for source, rows in rows_by_source.items()
        for row in rows
        if preferred_source[row["game_id"]] == source
    ]
    next_row_id = max((row["row_id"] for row in rows_by_source["log"]), default=0) + 1
    new_rows = numbered(
        [row for row in merged_rows if row["source"] != "log"],
        ["game_id", "team"],
        "place",
    )
    existing_rows = [row for row in merged_rows if row["source"] == "log"]
    return existing_rows + [
        {"row_id": next_row_id + row.pop("place")} | row for row in new_rows
    ]

"""Mappings from table column names to dashboard headings."""

from pyspark.sql import DataFrame

# For each table, the columns that the dashboard reads, in order, with their headings.
HEADINGS = {
    "player_games": {
        "player_name": "player_name",
        "mp": "MP",
        "fg": "FG",
        "fga": "FGA",
        "fg_pct": "FG_per",
        "fg3": "_3P",
        "fg3a": "_3PA",
        "fg3_pct": "_3P_per",
        "ft": "FT",
        "fta": "FTA",
        "ft_pct": "FT_per",
        "orb": "ORB",
        "drb": "DRB",
        "trb": "TRB",
        "ast": "AST",
        "stl": "STL",
        "blk": "BLK",
        "tov": "TOV",
        "pf": "PF",
        "pts": "PTS",
        "plus_minus": "plus_minus",
        "team": "team",
        "game_id": "game_ID",
        "away": "Away",
        "home": "Home",
        "away_score": "A_score",
        "home_score": "H_score",
        "game_date": "date",
        "opponent": "Against",
        "season": "Season",
        "fantasy_plus": "Fantasy_pts_+",
        "fantasy_minus": "Fantasy_pts_-",
        "fantasy": "Fantasy_ttfl",
    },
    "calendar": {"game_date": "Date", "away": "Away", "home": "Home", "arena": "Arena"},
    "rosters": {
        "shirt_number": "Number",
        "player": "Player",
        "pos": "Pos",
        "height_cm": "Ht",
        "weight_kg": "Wt",
        "birth_date": "Birth Date",
        "country": "From",
        "college": "College",
        "years_exp": "Exp",
        "team": "team",
    },
    "injuries": {
        "player": "Player",
        "team_name": "Team",
        "update_date": "Update",
        "team_code": "team_code",
        "injury_type": "Type",
        "details": "Details",
    },
    "player_deviations": {
        "player": "Players",
        "fantasy_dev": "fantasy_dev",
        "stats_dev": "stats_dev",
    },
    "fantasy_projections": {
        "player": "Players",
        "proj_full": "Projections_full",
        "proj_last10": "Projections_last_10_games",
    },
    "stat_projections": {
        "player": "Players",
        "pts_full": "pts_FS",
        "trb_full": "rbs_FS",
        "ast_full": "assists_FS",
        "pts_last10": "pts_last_10",
        "trb_last10": "rbs_last_10",
        "ast_last10": "assists_last_10",
    },
    "team_impact": {
        "pos_group": "Position",
        "opponent": "Against",
        "fantasy_mean": "Fantasy_ttfl_mean",
        "pts_mean": "points_mean",
        "trb_mean": "rbds_mean",
        "ast_mean": "assists_mean",
        "fantasy_impact": "fantasy_impact",
        "pts_impact": "pts_impact",
        "trb_impact": "rbds_impact",
        "ast_impact": "assists_impact",
    },
    "evaluation_log": {"eval_date": "Date", "mae": "MAE"},
}


def apply_headings(df: DataFrame, table: str) -> DataFrame:
    """Select a table's dashboard columns and rename them to their headings."""
    return df.select(*HEADINGS[table]).toDF(*HEADINGS[table].values())

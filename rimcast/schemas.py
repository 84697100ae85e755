"""Input table schemas and column lists shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()

# The cells that follow the player's name in a box score row, from left to right.
BOX_CELLS = tuple(
    "mp fg fga fg_pct fg3 fg3a fg3_pct ft fta ft_pct "
    "orb drb trb ast stl blk tov pf pts plus_minus".split()
)
RATE_CELLS = ("fg_pct", "fg3_pct", "ft_pct")


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


GAME_LOG_SCHEMA = _schema(
    player_name=TEXT,
    **{cell: DOUBLE if cell in ("mp", *RATE_CELLS) else INT for cell in BOX_CELLS},
    team=TEXT,
    game_id=TEXT,
    away=TEXT,
    home=TEXT,
    away_score=INT,
    home_score=INT,
    game_date=DATE,
    opponent=TEXT,
    season=INT,
    fantasy_plus=INT,
    fantasy_minus=INT,
    fantasy=INT,
)

SAVED_PAGES_SCHEMA = _schema(page_id=LONG, path=TEXT, fetched_at=TIME, html=TEXT)

INPUT_SCHEMAS = {
    "teams": _schema(team_code=TEXT, full_name=TEXT),
    "name_aliases": _schema(roster_name=TEXT, log_name=TEXT),
    "season_pages": SAVED_PAGES_SCHEMA,
    "schedule_pages": SAVED_PAGES_SCHEMA,
    "game_pages": SAVED_PAGES_SCHEMA,
    "team_pages": SAVED_PAGES_SCHEMA,
    "pages": _schema(page_id=LONG, url=TEXT, html=TEXT),
    "line_scores": _schema(
        game_id=TEXT, row_idx=INT, team=TEXT, total=INT, received_at=TIME
    ),
    "box_lines": _schema(
        game_id=TEXT,
        team=TEXT,
        row_idx=INT,
        player_name=TEXT,
        **dict.fromkeys(BOX_CELLS, TEXT),
        received_at=TIME,
    ),
    "injury_reports": _schema(
        report_id=LONG,
        team_code=TEXT,
        player=TEXT,
        update_text=TEXT,
        description=TEXT,
        received_at=TIME,
    ),
    "site_responses": _schema(response_id=LONG, url=TEXT, try_no=INT, html=TEXT),
    "native_names": _schema(
        name_id=LONG, source=TEXT, team_code=TEXT, player_name=TEXT
    ),
    "native_aliases": _schema(alias_id=LONG, native_name=TEXT, log_name=TEXT),
    "rosters": _schema(roster_id=LONG, player=TEXT, pos=TEXT, team=TEXT),
    "player_games": StructType([StructField("row_id", LONG), *GAME_LOG_SCHEMA.fields]),
}

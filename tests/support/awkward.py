"""A small dataset covering edge cases and data quality problems.

All names, games, injuries and pages are synthetic, and the malformed values are intentional.
"""

import random
from datetime import date, datetime, timedelta
from itertools import cycle

from rimcast.schemas import BOX_CELLS

TEAMS = {
    "ANT": "ALDER ANTS",
    "BEE": "BIRCH BEES",
    "COD": "CEDAR CODS",
    "DOE": "DUNE DOES",
    "ELK": "ELM ELKS",
    "FOX": "FERN FOXES",
    "ZZZ": "ALDER ANTS",
}
# ANT to DOE form a chain, so finding their league (connected component) takes multiple hops.
PAIRINGS = [("DOE", "COD"), ("COD", "BEE"), ("BEE", "ANT"), ("ELK", "FOX")]
LAST_DAY = date(2023, 10, 6)
POSITIONS = ["PG", "SG", "SF", "PF", "C", "G", "F-C", "sg-pg", "N/A", None]
NOON = datetime(2024, 2, 28, 12)


def make_log_row(rng, player_name, day, team, opponent, **overrides):
    """Generate a realistic game log row without a row ID."""
    fga = rng.randint(4, 20)
    fg3a = rng.randint(0, 4)
    fta = rng.randint(0, 8)
    fg, ft = rng.randint(0, fga), rng.randint(0, fta)
    fg3 = min(fg, rng.randint(0, fg3a))
    row = {
        stat: rng.randint(0, 5)
        for stat in ("orb", "drb", "ast", "stl", "blk", "tov", "pf")
    }
    row |= dict(
        fg=fg, fga=fga, fg3=fg3, fg3a=fg3a, ft=ft, fta=fta, pts=2 * fg + fg3 + ft
    )
    row |= dict(trb=row["orb"] + row["drb"], plus_minus=rng.randint(-9, 9))
    row |= dict(fg_pct=round(fg / fga, 3))
    row |= dict(mp=float(f"{rng.randint(15, 40)}.{rng.randint(0, 59):02}"))
    plus = sum(
        row[stat] for stat in ("pts", "trb", "ast", "stl", "blk", "fg", "fg3", "ft")
    )
    minus = row["tov"] + fga - fg + fg3a - fg3 + fta - ft
    away, home = sorted([team, opponent], reverse=day.day % 2 == 0)
    return (
        row
        | dict(
            player_name=player_name, team=team, opponent=opponent, away=away, home=home
        )
        | dict(
            game_id=f"{day:%Y%m%d}0{home}", game_date=day, away_score=99, home_score=104
        )
        | dict(season=2024 if day > date(2023, 9, 1) else 2023)
        | dict(fantasy_plus=plus, fantasy_minus=minus, fantasy=plus - minus)
        | overrides
    )


def shuffle_and_assign_ids(rng, rows, id_column):
    """Shuffle rows and assign unique random IDs, so ID order is independent of date order."""
    ids = rng.sample(range(-5, 3 * len(rows)), len(rows))
    return rng.sample(
        [row | {id_column: row_id} for row, row_id in zip(rows, ids)], len(rows)
    )


def make_player_names(team):
    return [f"{team.title()} Player{i}" for i in range(6)]


def player_games(rng):
    game_dates = [LAST_DAY - timedelta(days=5 * i) for i in range(21)]
    rows = [
        make_log_row(rng, name, day, team, opponent)
        for day in game_dates
        for pairing in PAIRINGS
        for team, opponent in (pairing, pairing[::-1])
        for name in [*make_player_names(team), "Guest Player"]
        if rng.random() < 0.9
    ]

    def make_career(name, n_games, **overrides):
        return [
            make_log_row(rng, name, day, "ANT", "BEE", **overrides)
            for day in game_dates[:n_games]
        ]

    for n_games in (1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12):
        rows += make_career(f"Played {n_games}", n_games)
    rows += make_career("Never Timed", 4, mp=None)
    rows += make_career("Always Zero", 5, fantasy=0, pts=0, trb=0, ast=0)
    rows += make_career("Same Minutes", 8, mp=25.0, blk=0)
    rows += make_career("Just Short", 3, mp=24.59)
    rows += make_career('Émile "Ace", Jr.\r\n\\ ', 3)
    rows += (
        make_career("ANT PLAYER1", 2)
        + make_career("Ant Player2 ", 1)
        + make_career("", 3)
    )
    rows += make_career("Same Game", 1) * 7
    rows += [
        make_log_row(rng, "No Rest", LAST_DAY - timedelta(days=days_ago), "ELK", "FOX")
        for days_ago in (1, 2, 2, 3, 6)
    ]
    rows += [
        row | {"fantasy": score}
        for row, score in zip(make_career("Below Par", 3), (-9, 2, -4))
    ]
    rows += [row | {"mp": None} for row in rng.sample(rows, 12)]
    rows += [row | {"fg": 30, "orb": 9} for row in rng.sample(rows, 4)]
    rows += rng.sample(rows, 15)
    rows += [
        make_log_row(
            rng,
            "Ant Player0",
            date(2022, 12, 30),
            "ANT",
            "NIL",
            mp=30.0,
            fantasy=0,
            ast=0,
        ),
        make_log_row(rng, "Elk Player0", date(2023, 1, 9), "OWN", "OWN", mp=30.0),
        make_log_row(rng, "Bee Player0", date(2023, 2, 1), "BEE", "ANT", mp=None),
    ]
    return shuffle_and_assign_ids(rng, rows, "row_id")


def rosters(rng):
    positions = cycle(POSITIONS)
    entries = [
        (name, next(positions), team)
        for team in list(TEAMS)[:6]
        for name in make_player_names(team)
    ]
    entries += [(f"Played {n_games}", "PG", "ANT") for n_games in range(13)]
    edge_case_names = (
        "Never Timed",
        "Always Zero",
        "Same Minutes",
        "Same Game",
        "Below Par",
        "Just Short",
    )
    entries += [(name, "SF", "BEE") for name in edge_case_names]
    entries += [
        ("Guest Player", "SF", "ANT"),
        ("Guest Player", "C", "ELK"),
        ("", "C", "NIL"),
    ]
    entries += [("Ant Player0", "PG", "ANT"), ("Ant Player0", None, "COD")]
    entries += [("ant player1", "C", "FOX")]
    entries += [
        ("Soren Saric", "C", "ANT"),
        ("Soren Saric", "PF", "ANT"),
        ("Old Name", None, "BEE"),
    ]
    return shuffle_and_assign_ids(
        rng, [dict(zip(("player", "pos", "team"), row)) for row in entries], "roster_id"
    )


NAMES = [
    "Søren Šarić",
    "Søren S\u030caric\u0301",
    "Łukasz Weiß",
    "Ant Player0",
    "Guest Player",
]
BAD_CELLS = [
    "",
    "n/a",
    "—",
    "1e2",
    "3.0",
    " 7 ",
    "+4",
    "00",
    "99999999999",
    "NaN",
    "1d",
    "٣",
    ".",
]
BAD_CLOCKS = [
    "",
    "--",
    "18",
    "1:2:3",
    " 9:05 ",
    ":30",
    "Did Not Play",
    "Did Not Play - Rest",
]
ABSENCES = [
    "Did Not Play",
    "Did Not Dress",
    "Not With Team",
    "Player Suspended",
    "did not dress",
]


def make_box_cells(rng, malformed):
    row = make_log_row(rng, "", LAST_DAY, "ANT", "BEE")
    cells = [f"{row['mp']:.2f}".replace(".", ":")]
    cells += [str(row.get(column, ".500")) for column in BOX_CELLS[1:]]
    if malformed:
        cells = [
            rng.choice(BAD_CELLS) if rng.random() < 0.4 else cell for cell in cells
        ]
        cells[0] = rng.choice([*BAD_CLOCKS, *["31:07"] * 8])
    return cells


def feed(rng, games):
    existing_ids = [row["game_id"] for row in games[:2]]
    valid_scores = [(0, "ANT", 101), (1, "BEE", 99)]
    scores_by_game = {
        "202309010BEE": valid_scores,
        "202309020BEE": valid_scores * 3 + [(2, "COD", 1)],
        existing_ids[0]: valid_scores,
        existing_ids[1]: valid_scores[:1],
        "202402010BEE": valid_scores + [(1, "BEE", 98)],
        "202402020BEE": valid_scores + [(0, None, 101)],
        "202402030BEE": [(0, "ANT", None), valid_scores[1]],
        "202402300BEE": valid_scores,
        "2024021 BEE": valid_scores,
        "202402040BEE": [],
        "202402050BEE": [(0, "ANT", 1), (0, "BEE", 2)],
    }
    line_scores = [
        dict(game_id=game_id, row_idx=row_idx, team=team, total=total, received_at=NOON)
        for game_id, team_scores in (
            scores_by_game | {"202402060BEE": valid_scores}
        ).items()
        for row_idx, team, total in team_scores
    ]
    box_lines = []
    for game_id in scores_by_game:
        for team in ("ANT", "BEE", "COD"):
            lines = [
                (name, make_box_cells(rng, rng.random() < 0.6))
                for name in [*NAMES, None, ""]
            ]
            lines += [
                (rng.choice(NAMES), [rng.choice([*ABSENCES, None])] * 20)
                for _ in range(2)
            ]
            box_lines += [
                dict(zip(BOX_CELLS, cells), game_id=game_id, team=team, row_idx=row_idx)
                | dict(player_name=name, received_at=NOON)
                for row_idx, (name, cells) in enumerate(lines + lines[:1])
            ]
    return rng.sample(line_scores, len(line_scores)), rng.sample(
        box_lines, len(box_lines)
    )


UPDATES = ["Tue, Oct 24, 2023", "Mon, Oct 24, 2023", "Sun, Oct 1, 2023"]
UPDATES += ["Fri, Feb 30, 2024", "soon"]
DESCRIPTIONS = [
    "Out (Knee) - sore - a week",
    "Out",
    "out - x",
    "Day To Day - x",
    "- only",
    "Out -",
]


def injury_reports(rng):
    rows = [
        dict(
            team_code=rng.choice(["ANT", "BEE"]),
            player=rng.choice([*NAMES, "Played 3", "Below Par", None]),
            update_text=rng.choice([*UPDATES, None]),
            description=rng.choice(
                [*DESCRIPTIONS, "", None, "Out - " + "long " * 1200]
            ),
        )
        for _ in range(40)
    ]
    timestamps = [
        datetime(2023, 11, 2),
        datetime(2023, 11, 30, 23, 59),
        datetime(2023, 12, 1),
        NOON,
    ]
    reports = [row | {"received_at": rng.choice(timestamps)} for row in rows * 3]
    return shuffle_and_assign_ids(rng, reports, "report_id")


def table(table_id, rows, heading="Heading"):
    """Render an HTML table. Each row is either a list of cell contents or raw HTML."""
    body = "".join(
        (
            row
            if isinstance(row, str)
            else f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>\n"
        )
        for row in rows
    )
    header = f'<tr class="over_header"><th>Top</th></tr><tr><th colspan=2>{heading}<th>&nbsp;</tr>'
    return f'<table class="grid" id="{table_id}"><thead>{header}</thead><tbody>{body}</tbody></table>'


def make_box_table(rng, team, totals=2):
    rows = [
        [f'<a href="/p">{name}</a>', *make_box_cells(rng, rng.random() < 0.3)]
        for name in NAMES
    ]
    rows += ['<tr class="bold thead"><th>Reserves</th><th>12</th></tr>', rows[0]]
    rows += [["Short&nbsp; Row", "12:30", "3"], ["", *make_box_cells(rng, False)]]
    rows += ["<TR><TH>Bench Warmer<TD COLSPAN='20'>Did Not Play"]
    return table(f"box-{team}-game-basic", rows + [["Totals", "240", "41"]] * totals)


def game_page(rng, line_score=(["ANT", 50, 51, "<b>101</b>"], ["BEE", 99]), totals=2):
    ignored_table = table("line_score", [["OLD", 1], ["OLD", 2]])
    return (
        f"<!-- {ignored_table} --><script>document.write('{ignored_table}')</script>"
        + make_box_table(rng, "BEE", totals)
        + table("line_score", line_score)
        + make_box_table(rng, "ANT")
        + ignored_table
        + table("", [["no id"]])
        + "<table id=extra><tr></tr><tr><td>1 &lt; 2 &amp; 3</table>"
    )


def saved(pages):
    """Build page records from ``(path, html)`` pairs. Fetch times are not in page ID order."""
    return [
        dict(
            page_id=page_id,
            path=path,
            html=html,
            fetched_at=NOON + timedelta(days=page_id * 5 % 4),
        )
        for page_id, (path, html) in enumerate(pages)
    ][::-1]


def game_pages(rng):
    full_html = game_page(rng)
    pages = [(f"/saved/202403{day:02}0BEE.html", game_page(rng)) for day in range(1, 7)]
    pages += [
        ("C:\\saved.2024\\202309010BEE.html", game_page(rng, totals=1)),
        ("/saved/202403100BEE.html", ""),
        ("/retry/202403100BEE.html", game_page(rng)),
        ("/saved/202403110BEE.html", None),
        ("/saved/202403120BEE.html.tmp", full_html),
        ("/saved/202402300BEE.html", full_html),
        ("/saved/2024031.html", full_html),
        ("/saved/202403130BEE.html", "<h1>Too many requests</h1>"),
        ("/saved/202403140BEE.html", full_html[: full_html.index("box-ANT") + 400]),
        ("/saved/202403150BEE.html", game_page(rng, [["ANT", 101]])),
        ("/saved/202403160BEE.html", game_page(rng, [["ANT", 101], ["BEE", ""]])),
        ("/saved/202403170BEE.html", game_page(rng, [["ANT", 101], []])),
        (
            "/saved/202403180BEE.html",
            game_page(rng, [["ANT", 1], ["BEE", 2], ["COD", 3]]),
        ),
        ("/saved/202403190BEE.html", game_page(rng, [["ANT", 101], ["COD", 99]])),
        ("/saved/202403200B.EE.html", game_page(rng, [["ANT", 101], ["ANT", "+99"]])),
        ("/again/202403130BEE.html", full_html),
        ("/again/202403010BEE.html", full_html),
        ("202403100BEE.html", full_html),
    ]
    return saved(pages)


def team_pages():
    def make_player_row(
        name,
        jersey="7",
        pos="C",
        height="6-7",
        weight="220",
        birth_date="December 5, 1999",
        exp="4",
    ):
        return [
            jersey,
            name,
            pos,
            height,
            weight,
            birth_date,
            "<span>xa</span>",
            exp,
            "Elm A&amp;M",
        ]

    ants_roster = [
        make_player_row(
            "Søren Šarić <small>(TW)</small>", jersey="30, 12", height="6-3", exp="R"
        ),
        make_player_row("Søren Šarić", pos="PF", weight="219.5"),
        make_player_row(
            "Ant Player0", "", "PG", "unknown", "heavy", "February 30, 1999", ""
        ),
        make_player_row("Ant Player1", jersey="00", pos="", height="6-7-1"),
        make_player_row("Luke Weiss", height="7"),
        make_player_row("(TW)"),
        make_player_row(""),
        ["9", "Short Row"],
    ]
    bees_roster = [
        make_player_row("Guest Player"),
        make_player_row("Guest Player"),
        make_player_row("Old Name", pos=""),
    ]
    injuries = [
        [name, "Alder Ants", update, description]
        for name, update, description in zip(
            cycle(NAMES), cycle(UPDATES), [*DESCRIPTIONS, ""]
        )
    ]
    second_snapshot = table("roster", ants_roster[:2] + bees_roster) + table(
        "injuries", injuries[1::-1]
    )
    return saved(
        [
            (
                "/teams/BEE.html",
                table("roster", bees_roster) + table("injuries", injuries[2:4]),
            ),
            (
                "/teams/ANT.html",
                table("roster", ants_roster) + table("injuries", injuries),
            ),
            ("D:\\old\\ANT.html", second_snapshot),
            (
                "/teams/COD.html",
                f"<!-- {table('roster', ants_roster)} -->"
                + table("injuries", injuries[4:5]),
            ),
            (
                "/teams/DOE.html.bak",
                table("roster", ants_roster) + table("injuries", injuries),
            ),
            ("/teams/ELK.html", None),
            ("/teams/FOX.html", table("roster", [])),
        ]
    )


def schedule_pages(games):
    def render_game_row(day, away, home, link="", arena="Elm &amp; Oak Hall"):
        day = day if isinstance(day, str) else f"Mon, {day:%b} {day.day}, {day.year}"
        away, home = (TEAMS.get(team, team).title() for team in (away, home))
        return (
            f'<tr><th class="left">{day}</th><td class="right pad-left">7:00p</td>'
            f'<td class="left club">{away}</td><td class=left>{home}</td>'
            f'<td><a href="{link}">Box</a></td><td class="left">{arena}</td><td class="note left">'
        )

    game_ids = [
        games[0]["game_id"],
        "202402010BEE",
        "202403010BEE",
        "202403110BEE",
        "202403120BEE",
    ]
    past_games = [
        render_game_row(LAST_DAY, "ANT", "BEE", f"/boxscores/{game_id}.html")
        for game_id in game_ids
    ]
    past_games += [
        render_game_row("TBD", "ANT", "BEE", link)
        for link in ("/Boxscores/1.html", "/boxscores/")
    ]
    past_games += [
        render_game_row("", "", "BEE", "/boxscores/2.html?tab=1&amp;x", arena="")
    ]
    past_games += [
        render_game_row(LAST_DAY, "ANT", "BEE", "/boxscores/pbp/202403110BEE.html")
    ]
    upcoming_games = [
        render_game_row(LAST_DAY + timedelta(days=days_ahead), *pairing)
        for days_ahead in (1, 3)
        for pairing in [*PAIRINGS, ("ANT", "BEE"), ("ANT", "BEE"), ("Nobody", "ELK")]
    ]
    return saved(
        [
            (
                "/s/AA_2024_games-october.html",
                table("schedule", past_games + upcoming_games),
            ),
            ("/t/AA_2024_games-october.html", table("schedule", upcoming_games[:3])),
            (
                "/s/AA_2024_games-may.html",
                table("schedule", upcoming_games).replace("note left", "", 1),
            ),
            (
                "/s/AA_2024_games-june.html",
                "<table>" + render_game_row(date(2024, 6, 1), "ELK", "FOX"),
            ),
            (
                "/2024/AA_2023_games-may.html",
                render_game_row(LAST_DAY, "ELK", "FOX", "/boxscores/old.html"),
            ),
            ("/s/BB_2024_games-october.html", ""),
            ("/s/BB_2024_games-november.html", None),
        ]
    )


LINKS_HTML = (
    '<A HREF="/b/one.html">1</A><a href=\'/a/one.html\'>2</a><a href=two.html>3</a><a href="">4</a>'
    '<a name="x">5</a><abbr href="/no">6</abbr>'
    '<a data-href="/no" title="a > b" href="/q?a=1&amp;b">'
    '<!-- <a href="/no"> --><style><a href="/no"></style><script>"<a href=/no>"</script>'
    '<img alt="<a href=/no>"><a\nhref = " /dir/"><a href="//other.example/x"><a href="/dir/">'
    '<a href="https://other.example/y#z" href="/no"><a href="/cut'
)


def tables():
    """Return all input tables keyed by name. The data is deterministic."""
    rng = random.Random(7)
    games = player_games(rng)
    line_scores, box_lines = feed(rng, games)
    urls = [
        "https://site.example/a/b?c",
        "http://site.example?x=/y",
        "site.example/a",
        None,
    ]
    season_pages = [
        ("/s/AA_2024_games.html", LINKS_HTML),
        ("/2024/AA_2023_games.html", '<a href="/old">'),
    ]
    aliases = {
        "Luke Weiss": "Lukasz Weiss",
        "Lukasz Weiss": "Never Used",
        "Nobody": "No One",
    }
    return {
        "teams": [dict(team_code=code, full_name=name) for code, name in TEAMS.items()],
        "name_aliases": [
            dict(roster_name=alias, log_name=log_name)
            for alias, log_name in aliases.items()
        ],
        "season_pages": saved(
            [*season_pages, season_pages[0], ("/s/BB_2024_games.html", None)]
        ),
        "schedule_pages": schedule_pages(games),
        "game_pages": game_pages(rng),
        "team_pages": team_pages(),
        "pages": [
            dict(page_id=page_id, url=url, html=html)
            for page_id, (url, html) in enumerate(
                zip(cycle(urls), [LINKS_HTML] * 4 + ["", None])
            )
        ],
        "line_scores": line_scores,
        "box_lines": box_lines,
        "injury_reports": injury_reports(rng),
        "rosters": rosters(rng),
        "player_games": games,
    }

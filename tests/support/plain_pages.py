"""Row-by-row reference implementations of the page-parsing jobs, using the stdlib HTML parser."""

import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser

from tests.support.data import rows_of

BASE_URL = "https://stats.example"
BOX_COLUMNS = "fg fga fg_pct fg3 fg3a fg3_pct ft fta ft_pct orb drb trb ast stl blk tov pf pts plus_minus"


class Page(HTMLParser):
    """Extract a page's links, tables and cells with class "left". Nested tables are unsupported."""

    def __init__(self, html):
        super().__init__()
        self.links = []
        self.left = {"th": [], "td": []}
        self.tables = {}
        self.table = self.row = self.cell = None
        self.in_head = False
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        attrs = dict(reversed(attrs))
        classes = (attrs.get("class") or "").split()
        if tag == "a" and attrs.get("href"):
            self.links.append(attrs["href"])
        if tag in ("th", "td", "tr", "thead", "tbody", "tfoot"):
            self.close_cell()
        if tag == "table":
            self.table = {"id": attrs.get("id"), "headings": None, "rows": []}
        if tag in ("table", "thead", "tbody", "tfoot"):
            self.in_head = tag == "thead"
        if tag == "tr":
            self.row = []
            if self.table and self.in_head:
                self.table["headings"] = self.row
            elif self.table and "thead" not in classes and "over_header" not in classes:
                self.table["rows"].append(self.row)
        if tag in ("th", "td"):
            self.cell = (tag, classes, max(integer(attrs.get("colspan")) or 1, 1), [])

    def handle_endtag(self, tag):
        if tag in ("th", "td", "tr", "thead", "tbody", "tfoot", "table"):
            self.close_cell()
        if tag == "thead":
            self.in_head = False
        if tag == "table" and self.table:
            if self.table["id"]:
                self.tables.setdefault(self.table["id"], self.table)
            self.table = self.row = None

    def handle_data(self, data):
        if self.cell:
            self.cell[3].append(data)

    def close_cell(self):
        if self.cell:
            tag, classes, colspan, text_parts = self.cell
            value = re.sub(r"\s+", " ", "".join(text_parts)).strip() or None
            if self.row is not None:
                self.row.extend([value] * colspan)
            if "left" in classes:
                self.left[tag].append(value)
            self.cell = None

    def rows(self, table_id, num_columns):
        table_rows = self.tables.get(table_id, {"rows": []})["rows"]
        return [(row + [None] * num_columns)[:num_columns] for row in table_rows]


def integer(text):
    if (
        text
        and re.fullmatch(r"[+-]?[0-9]+", text.strip())
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def number(text):
    digits = re.sub(r"^[+-]", "", (text or "").strip()).replace(".", "", 1)
    return float(text) if digits.isascii() and digits.isdigit() else None


def parse_date(text, date_format):
    try:
        return datetime.strptime(text or "", date_format).date()
    except ValueError:
        return None


def strip_accents(name):
    replacements = dict(zip("ßæøđłÆØĐŁ", "ss ae o d l AE O D L".split()))
    decomposed = unicodedata.normalize("NFKD", name)
    return "".join(
        replacements.get(c, c) for c in decomposed if unicodedata.category(c)[0] != "M"
    )


@cache
def saved(data_dir, table):
    pages = sorted(rows_of(data_dir, table), key=lambda page: page["page_id"])
    return [
        {
            **page,
            "name": re.split(r"[/\\]", page["path"])[-1],
            "page": Page(page["html"]),
        }
        for page in pages
    ]


def _build_fetch_list(data_dir, table, link_filter, season):
    urls = {
        BASE_URL + href
        for page in saved(data_dir, table)
        if str(season) in page["name"]
        for href in page["page"].links
        if link_filter(href)
    }
    min_url_by_file_name = {
        url.split("/")[-1]: url for url in sorted(urls, reverse=True)
    }
    return [
        {"file_name": name, "url": url} for name, url in min_url_by_file_name.items()
    ]


def is_box_score(href):
    return "boxscores" in href and ".html" in href


def _get_saved_file_names(data_dir):
    return {page["name"] for page in saved(data_dir, "game_pages") if page["html"]}


def _schedule_links(data_dir):
    return {
        href
        for page in saved(data_dir, "schedule_pages")
        for href in page["page"].links
    }


def schedule_fetch_list(data_dir, season=2024):
    return _build_fetch_list(data_dir, "season_pages", bool, season)


def game_fetch_list(data_dir, season=2024):
    candidates = _build_fetch_list(data_dir, "schedule_pages", is_box_score, season)
    saved_names = _get_saved_file_names(data_dir)
    return [row for row in candidates if row["file_name"] not in saved_names]


def stream_game_links(data_dir):
    saved_names = _get_saved_file_names(data_dir)
    urls = [BASE_URL + href for href in _schedule_links(data_dir) if is_box_score(href)]
    candidates = [{"url": url, "file_name": url.split("/")[-1]} for url in urls]
    return [row for row in candidates if row["file_name"] not in saved_names]


def schedule_coverage(data_dir):
    links = [
        h for h in _schedule_links(data_dir) if "boxscores" in h and h.endswith(".html")
    ]
    game_ids_by_source = {
        "in_log": {row["game_id"] for row in rows_of(data_dir, "player_games")},
        "in_feed": {row["game_id"] for row in rows_of(data_dir, "box_lines")},
        "in_pages": {
            name[:-5]
            for name in _get_saved_file_names(data_dir)
            if name.endswith(".html")
        },
    }
    for game_id in {href.split("/")[-1][:-5] for href in links}:
        coverage = {
            source: game_id in ids for source, ids in game_ids_by_source.items()
        }
        yield {"game_id": game_id, **coverage, "missing": not any(coverage.values())}


def page_links(data_dir):
    for page in rows_of(data_dir, "pages"):
        scheme, separator, rest = (page["url"] or "").partition("://")
        origin = scheme + separator + re.split("[/?#]", rest)[0] if separator else ""
        for link_idx, href in enumerate(Page(page["html"]).links):
            url = origin + href if href[0] == "/" and href[:2] != "//" else href
            yield {
                "page_id": page["page_id"],
                "link_idx": link_idx,
                "href": href,
                "link_url": url,
                "file_name": url.split("/")[-1],
            }


def html_table_rows(data_dir):
    for page in saved(data_dir, "game_pages"):
        for table_id, table in page["page"].tables.items():
            for row_idx, row in enumerate(table["rows"]):
                yield {
                    "page_id": page["page_id"],
                    "table_id": table_id,
                    "row_idx": row_idx,
                    "headings": table["headings"],
                    "cells": row,
                }


def _parse_game_date(name):
    date_match = re.match("([0-9]{4})([0-9]{2})([0-9]{2})", name)
    return date_match and parse_date(" ".join(date_match.groups()), "%Y %m %d")


def _get_page_status(page, seen):
    name, tables = page["name"], page["page"].tables
    if not name.endswith(".html"):
        return "not_html"
    if not page["html"]:
        return "empty"
    if name in seen:
        return "repeat"
    seen.add(name)
    if not _parse_game_date(name):
        return "bad_date"
    if "line_score" not in tables:
        return "no_line_score"
    score_rows = tables["line_score"]["rows"]
    if len(score_rows) != 2 or not all(
        row and row[0] and integer(row[-1]) is not None for row in score_rows
    ):
        return "bad_line_score"
    return (
        "ok"
        if all(f"box-{row[0]}-game-basic" in tables for row in score_rows)
        else "no_box_score"
    )


def game_page_audit(data_dir):
    seen = set()
    return [
        {
            "page_id": page["page_id"],
            "file_name": page["name"],
            "status": _get_page_status(page, seen),
        }
        for page in saved(data_dir, "game_pages")
    ]


def _deduplicate(rows):
    return list({tuple(row.values()): row for row in rows}.values())


def _extract_log_rows(page):
    away, home = page["page"].tables["line_score"]["rows"]
    game_date = _parse_game_date(page["name"])
    for team, opponent in ((away[0], home[0]), (home[0], away[0])):
        for name, raw_minutes, *raw_stats in page["page"].rows(
            f"box-{team}-game-basic", 21
        )[:-2]:
            mp = number((raw_minutes or "").replace(":", "."))
            if not name or mp is None:
                continue
            stats = {
                column: number(text) if column.endswith("_pct") else integer(text) or 0
                for column, text in zip(BOX_COLUMNS.split(), raw_stats)
            }
            shots_made = stats["fg"] + stats["fg3"] + stats["ft"]
            fantasy_plus = (
                shots_made
                + stats["pts"]
                + stats["trb"]
                + stats["ast"]
                + stats["stl"]
                + stats["blk"]
            )
            fantasy_minus = (
                stats["tov"] + stats["fga"] + stats["fg3a"] + stats["fta"] - shots_made
            )
            yield {
                "player_name": strip_accents(name),
                "mp": mp,
                **stats,
                "team": team,
                "game_id": page["name"][:-5],
                "away": away[0],
                "home": home[0],
                "away_score": int(away[-1]),
                "home_score": int(home[-1]),
                "game_date": game_date,
                "opponent": opponent,
                "season": 2024 if game_date > date(2023, 9, 1) else 2023,
                "fantasy_plus": fantasy_plus,
                "fantasy_minus": fantasy_minus,
                "fantasy": fantasy_plus - fantasy_minus,
            }


def build_game_log(data_dir):
    audited_pages = zip(saved(data_dir, "game_pages"), game_page_audit(data_dir))
    valid_pages = [
        page for page, audit_row in audited_pages if audit_row["status"] == "ok"
    ]
    return _deduplicate(row for page in valid_pages for row in _extract_log_rows(page))


stream_game_log = build_game_log


def build_calendar(data_dir, season=2024):
    for page in saved(data_dir, "schedule_pages"):
        date_cells = page["page"].left["th"]
        data_cells = page["page"].left["td"]
        if str(season) in page["name"] and len(data_cells) == 4 * len(date_cells):
            for raw_date, away, home, arena in zip(
                date_cells, data_cells[::4], data_cells[1::4], data_cells[2::4]
            ):
                game_date = parse_date(raw_date, "%a, %b %d, %Y")
                yield {
                    "game_date": game_date,
                    "away": away,
                    "home": home,
                    "arena": arena,
                }


def season_backfill(data_dir):
    jobs = {
        "schedule_page": schedule_fetch_list,
        "game_page": game_fetch_list,
        "calendar": build_calendar,
    }
    null_defaults = dict.fromkeys(
        ("file_name", "url", "game_date", "away", "home", "arena")
    )
    return [
        {"season": season, "item": item} | null_defaults | row
        for season in (2023, 2024)
        for item, job in jobs.items()
        for row in job(data_dir, season)
    ]


def _extract_team_rows(data_dir, table_id, num_columns):
    pages = [
        page for page in saved(data_dir, "team_pages") if page["name"].endswith(".html")
    ]
    for page in sorted(pages, key=lambda page: page["name"]):
        for row in page["page"].rows(table_id, num_columns):
            yield page["name"][:-5], row


def _height_to_cm(height):
    parts = [integer(part) for part in (height or "").split("-")]
    if len(parts) != 2 or None in parts:
        return 0
    return round((12 * parts[0] + parts[1]) * Fraction("2.54"))


def build_roster(data_dir):
    aliases = {
        row["roster_name"]: row["log_name"] for row in rows_of(data_dir, "name_aliases")
    }
    players = []
    for team, row in _extract_team_rows(data_dir, "roster", 9):
        (
            shirt_number,
            name,
            pos,
            height,
            weight,
            birth_date,
            country,
            years_exp,
            college,
        ) = row
        name = strip_accents(name or "")
        name = name[:-4].rstrip() if name.endswith("(TW)") else name
        players.append(
            {
                "shirt_number": integer((shirt_number or "").split(",")[0]) or 0,
                "player": aliases.get(name, name),
                "pos": pos,
                "height_cm": _height_to_cm(height),
                "weight_kg": round((number(weight) or 0) * 0.453592),
                "birth_date": parse_date(birth_date, "%B %d, %Y"),
                "country": country,
                "college": college,
                "years_exp": integer(years_exp) or 0,
                "team": team,
            }
        )
    return _deduplicate(row for row in players if row["player"])


def build_injuries(data_dir):
    injuries_by_details = {}
    for team, (player, team_name, update_date, description) in _extract_team_rows(
        data_dir, "injuries", 4
    ):
        injury_type, details = (
            (description.split("-", 1) + [None])[:2] if description else (None, None)
        )
        injuries_by_details[details] = {
            "player": player,
            "team_name": team_name,
            "update_date": parse_date(update_date, "%a, %b %d, %Y"),
            "team_code": team,
            "injury_type": injury_type,
            "details": details,
        }
    return injuries_by_details.values()


def roster_merge(data_dir):
    old_positions = {}
    new_positions = defaultdict(list)
    for row in sorted(rows_of(data_dir, "rosters"), key=lambda row: row["roster_id"]):
        old_positions.setdefault((row["team"], row["player"]), row["pos"])
    for row in build_roster(data_dir):
        new_positions[row["team"], row["player"]].append(row["pos"])
    parsed_teams = {team for team, _ in new_positions}
    for key in {*old_positions, *new_positions}:
        old_pos = old_positions.get(key)
        new_pos = min(filter(None, new_positions.get(key, [])), default=None)
        if key not in new_positions:
            change = "removed" if key[0] in parsed_teams else "kept"
        else:
            change = (
                "added"
                if key not in old_positions
                else "same" if old_pos == new_pos else "changed"
            )
        yield dict(
            team=key[0], player=key[1], old_pos=old_pos, new_pos=new_pos, change=change
        )


def team_next_games(data_dir):
    team_codes = {}
    for row in sorted(rows_of(data_dir, "teams"), key=lambda row: row["team_code"]):
        team_codes.setdefault(row["full_name"].lower(), row["team_code"])
    latest_game_date = max(
        (row["game_date"] for row in rows_of(data_dir, "player_games")),
        default=date.max,
    )
    upcoming_games = defaultdict(set)
    for game in build_calendar(data_dir):
        away, home = (
            team_codes.get((game[side] or "").lower()) for side in ("away", "home")
        )
        if game["game_date"] and game["game_date"] > latest_game_date and away and home:
            upcoming_games[home].add((game["game_date"], away, True))
            upcoming_games[away].add((game["game_date"], home, False))
    for team, games in upcoming_games.items():
        for game_no, (game_date, opponent, at_home) in enumerate(
            sorted(games), start=1
        ):
            yield dict(
                team=team,
                game_no=game_no,
                game_date=game_date,
                opponent=opponent,
                at_home=at_home,
            )

"""Compare name spellings across tables, since every player join uses the name as its key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    regexp_replace,
    trim,
    upper,
    when,
)

from rimcast.functions.names import composed, loose_spelling, plain_spelling
from rimcast.functions.transliteration import ascii_spelling, needs_fallback
from rimcast.operators.joins import lookup_join
from rimcast.sources.scratch import materialize


def count_raw_names(*name_dfs: DataFrame) -> DataFrame:
    """Count the rows for each distinct spelling across single-column DataFrames."""
    names = reduce(DataFrame.union, name_dfs).toDF("raw_name")
    return names.dropna().groupBy("raw_name").agg(count("*").alias("n_rows"))


def with_unaccented_names(names: DataFrame) -> DataFrame:
    """Add ``plain_name``, the raw name with its accents removed."""
    return _with_spelling_count(
        names.withColumn("plain_name", plain_spelling("raw_name")), "plain_name"
    )


def with_ascii_names(
    names: DataFrame, native_aliases: DataFrame, name_aliases: DataFrame
) -> DataFrame:
    """Transliterate raw names from any script to ASCII and record the ``method`` used.

    The method is "alias" for a manual override of the name or its ASCII form, "letters" if the
    character mappings were sufficient, and "fallback" for a best guess that needs an alias. Native
    aliases match regardless of case and extra whitespace; the latest entry for a name is used.
    """
    keyed_aliases = native_aliases.withColumn(
        "key", _normalize_alias_key(col("native_name"))
    )
    latest_aliases = keyed_aliases.groupBy("key").agg(
        max_by("log_name", "alias_id").alias("native_alias")
    )
    raw = col("raw_name")
    normalized = names.withColumns(
        {"key": _normalize_alias_key(raw), "roster_name": ascii_spelling(raw)}
    )
    joined = lookup_join(
        lookup_join(normalized, latest_aliases, "key", "left"),
        name_aliases,
        "roster_name",
        "left",
    )
    alias = coalesce("native_alias", "log_name")
    method = when(alias.isNotNull(), "alias").when(needs_fallback(raw), "fallback")
    ascii_columns = {
        "ascii_name": coalesce(ascii_spelling(alias), "roster_name"),
        "method": method.otherwise("letters"),
    }
    return _with_spelling_count(
        joined.withColumns(ascii_columns), "ascii_name", "method"
    )


def _normalize_alias_key(name: Column) -> Column:
    return upper(trim(regexp_replace(composed(name), r"[\s\p{Z}]+", " ")))


def _with_spelling_count(names: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Add ``n_spellings``, the number of raw names that share a value in the column ``key``."""
    normalized = materialize(names.select("raw_name", key, "n_rows", *extra_columns))
    counts = normalized.groupBy(key).agg(count("*").alias("n_spellings"))
    return lookup_join(normalized, counts, key).select(
        "raw_name", key, "n_rows", "n_spellings", *extra_columns
    )


def find_unmatched_names(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return names found only in the log or the roster, with a likely match as ``suggestion``."""
    tagged = games.select(
        col("player_name").alias("name"), lit(True).alias("in_log")
    ).union(rosters.select("player", lit(False)))
    counts = tagged.groupBy("name").agg(
        count_if("in_log").alias("n_log"), count_if(~col("in_log")).alias("n_roster")
    )
    names = counts.withColumn("loose", loose_spelling(col("name")))
    in_log = col("n_log") > 0
    on_roster = col("n_roster") > 0
    suggestions = names.groupBy("loose").agg(
        F.min(when(in_log, col("name"))).alias("log_name"),
        F.min(when(on_roster, col("name"))).alias("roster_name"),
    )
    return lookup_join(names.filter(in_log != on_roster), suggestions, "loose").select(
        "name",
        when(in_log, "log").otherwise("roster").alias("found_in"),
        (col("n_log") + col("n_roster")).alias("n_rows"),
        when(in_log, col("roster_name")).otherwise(col("log_name")).alias("suggestion"),
    )

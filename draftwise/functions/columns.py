"""Column expressions used across the jobs. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def strip(c: ColumnLike) -> Column:
    """Text without the white space around it, tabs and line ends included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_name(c: ColumnLike, collapse_spaces: bool = False) -> Column:
    """Lower case, dots removed, outer white space trimmed (optionally inner runs collapsed)."""
    out = strip(F.replace(F.lower(_col(c)), F.lit("."), F.lit("")))
    if collapse_spaces:
        out = F.regexp_replace(out, r"\s+", " ")
    return out


def prospect_key(url: ColumnLike = "url", player: ColumnLike = "player", year: ColumnLike = "year") -> Column:
    """A prospect's key: the profile url, else ``player-year``; null when neither can be built."""
    return F.coalesce(_col(url), F.concat(_col(player), F.lit("-"), _col(year).cast("string")))


HEIGHT_PATTERN = r"^([0-9]+)-([0-9]+)$"


def height_is_wellformed(c: ColumnLike) -> Column:
    """True for ``F-I`` text (two digit runs around one hyphen, outer white space ignored)."""
    return strip(c).rlike(HEIGHT_PATTERN)


def height_to_inches(c: ColumnLike) -> Column:
    """``"F-I"`` gives 12*F + I as an int; malformed text and null give null. No range check."""
    text = strip(c)
    feet = F.regexp_extract(text, HEIGHT_PATTERN, 1).try_cast("long")
    inches = F.regexp_extract(text, HEIGHT_PATTERN, 2).try_cast("long")
    total = F.try_add(F.try_multiply(feet, F.lit(12)), inches)
    return F.when(height_is_wellformed(c), total.try_cast("int"))


def age_band(c: ColumnLike) -> Column:
    """Below 22 ``under_22yo``; 24 or more ``over_23yo``; anything else, null and NaN too, ``22-23yo``."""
    age = nan_to_null(c)
    return F.when(age < 22, "under_22yo").when(age >= 24, "over_23yo").otherwise("22-23yo")


def lookup(c: ColumnLike, mapping: dict[str, str]) -> Column:
    """Map a value through a literal table; unknown values and null give null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def invert_groups(groups: dict[str, list[str]]) -> dict[str, str]:
    """``{group: [code, ...]}`` to ``{code: group}``."""
    return {code: group for group, codes in groups.items() for code in codes}


def game_date(game_code: ColumnLike = "game_code") -> Column:
    """The game's date: the last eight digits of ``game_code`` read as yyyymmdd, at midnight."""
    digits = F.lpad((_col(game_code) % 100000000).cast("string"), 8, "0")
    return F.to_timestamp(digits, "yyyyMMdd")


def team_of_game(game_code: ColumnLike = "game_code") -> Column:
    """The team code encoded in a game code (``team_code * 100000000 + yyyymmdd``)."""
    return F.floor(_col(game_code) / F.lit(100000000)).cast("bigint")

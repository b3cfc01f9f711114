"""Position, class and recoding lookups.

Each table is data, not logic: the values below are the code lists the draft
models and the roster linkage are built on, written out as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from draftwise.functions.columns import ColumnLike, invert_groups, lookup

# Draft / combine position code -> position group (26 codes, 9 groups).
POSITION_GROUPS = {
    "OL": ["OT", "OG", "C", "OL", "T", "G"],
    "WR": ["WR"],
    "QB": ["QB"],
    "RB": ["RB", "FB"],
    "TE": ["TE"],
    "DL": ["DE", "DT", "DL", "NT"],
    "LB": ["LB", "ILB", "OLB"],
    "DB": ["CB", "DB", "FS", "S", "SS"],
    "ST": ["K", "P", "LS"],
}

# Raw roster / archive position code -> rolled-up position (39 codes, 17 positions).
ROSTER_POSITION_ROLLUP = {
    "OL": ["OT", "OG", "C", "OL"],
    "WR": ["WR", "SE", "FL"],
    "QB": ["QB"],
    "RB": ["RB", "HB", "TB", "SB"],
    "TE": ["TE"],
    "FB": ["FB"],
    "DE": ["DE"],
    "DT": ["DT", "DL", "NG", "NT"],
    "ILB": ["ILB", "LB", "MLB"],
    "OLB": ["OLB", "SLB", "WLB"],
    "CB": ["CB", "DB"],
    "FS": ["FS", "ROV"],
    "SS": ["SS", "DS", "S"],
    "K": ["K", "PK"],
    "P": ["P"],
    "LS": ["LS", "SN"],
    "OTH": ["HOLD", "ATH"],
}

# Raw roster / archive position code -> position group (39 codes, 10 groups).
ROSTER_POSITION_GROUPS = {
    "OL": ["OT", "OG", "C", "OL"],
    "WR": ["WR", "SE", "FL"],
    "QB": ["QB"],
    "RB": ["RB", "HB", "TB", "SB", "FB"],
    "TE": ["TE"],
    "DL": ["DE", "DT", "DL", "NG", "NT"],
    "LB": ["ILB", "LB", "MLB", "OLB", "SLB", "WLB"],
    "DB": ["CB", "DB", "FS", "ROV", "SS", "DS", "S"],
    "ST": ["K", "PK", "P", "LS", "SN"],
    "OTH": ["HOLD", "ATH"],
}

# Raw position code -> side of the ball (41 codes, 4 sides).
SIDE_OF_BALL = {
    "offense": ["FB", "TE", "WR", "OL", "OG", "OT", "C", "QB", "RB", "HB", "SE", "TB", "FL", "OC", "SB"],
    "defense": ["DT", "S", "CB", "LB", "DL", "DB", "OLB", "DE", "DS", "FS", "SS", "WLB", "NT", "ILB", "MLB",
                "SLB", "RV", "NG", "ROV"],
    "special_teams": ["K", "PK", "P", "LS", "SN"],
    "other": ["HOLD", "ATH"],
}

# Corrected draft position scheme: these codes are replaced, all others kept.
POSITION_CORRECTIONS = {"P": "ST", "K": "ST", "LS": "ST", "T": "OT", "G": "OG", "S": "FS", "NT": "DT"}

# Roster class -> seniority rank; any other value ranks lowest.
CLASS_RANK = {"FR": 1, "SO": 2, "JR": 3, "SR": 4}


def position_group(c: ColumnLike) -> Column:
    """Draft-scheme position group; other codes and null give null."""
    return lookup(c, invert_groups(POSITION_GROUPS))


def roster_position(c: ColumnLike) -> Column:
    return lookup(c, invert_groups(ROSTER_POSITION_ROLLUP))


def roster_position_group(c: ColumnLike) -> Column:
    return lookup(c, invert_groups(ROSTER_POSITION_GROUPS))


def side_of_ball(c: ColumnLike) -> Column:
    return lookup(c, invert_groups(SIDE_OF_BALL))


def corrected_position(c: ColumnLike) -> Column:
    """Apply POSITION_CORRECTIONS; unlisted values pass through unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(lookup(col, POSITION_CORRECTIONS), col)


def class_rank(c: ColumnLike) -> Column:
    """Seniority rank FR 1 .. SR 4 (exact match); other values and null give 0."""
    pairs = []
    for key, value in CLASS_RANK.items():
        pairs += [F.lit(key), F.lit(value)]
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(0))


def position_group_sql(column: str) -> str:
    """The same draft-scheme lookup as a SQL CASE expression, for SQL statements of job results."""
    arms = " ".join(
        f"WHEN {column} IN ({', '.join(repr(code) for code in codes)}) THEN '{group}'"
        for group, codes in POSITION_GROUPS.items()
    )
    return f"(CASE {arms} ELSE NULL END)"

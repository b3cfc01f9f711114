"""Secrets in texts: fixed patterns, and credential values that would be hard to guess.

Three patterns find assignments (``token = ...``), access key ids and long
hexadecimal strings. Beside them, the value after any credential word is
rated by how many guesses an informed attacker needs: the value is segmented
into known words, word-like letters, dates, repeats, keyboard walks and brute-force characters so that
the product of the guesses is smallest. Values above a limit are secrets;
``password: changeme2019`` is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.sources.tables import table_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# A name with a credential word in it, a sign, and the value: quoted up to the closing quote, or else up to a blank, a tag,
# a quote at its end, or a comma or semicolon that ends it or starts the next setting. Atomic groups keep the search linear.
CONTEXT = re.compile(r"""(?<![\w-])(?>[\w-]*?(?:passw(?:or)?d|passphrase|passcode|pwd|secret(?!ar)|token(?!i)|credentials?|(?:api|access|private|auth)[ _-]?key))"""
                     r"""[\w-]*+(?:\x20(?:access\x20)?key\b)?+["']?\s*+(?:=>|:=|[:=]|\bis\b)\s*+"""
                     r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`"""
                     r"""|["'`]?((?:[^\s"'`<,;]|["'`](?=\w)|<(?![/!]?[a-z][\w-]*+[^<>\n]{0,99}>)|[,;](?=[^\s"'`,;])(?!\s*\w+[=:]))++))""", re.I | re.A)
# References to a value kept elsewhere, numbers with grouped digits, links without a user, and calls.
NO_VALUE = re.compile(r"[$#%]?\{.*\}|\d{1,3}(?:,\d{3})+(?:\.\d+)?[.]?|[A-Za-z][\w+.-]*://[^@]*|(?:[A-Za-z_]\w*\.)*[A-Za-z_]\w*\([^()]*\)[;,.]*", re.S)
# A text without any of these has no assignment and no credential value.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
# Seven or more random characters reach this; words with a year or a few signs do not.
LEAST_COST = 6.5
KINDS = ("assign", "access", "hex", "value")

# Words that people put into passwords, likeliest first; the position is the number of guesses.
COMMON_WORDS = """password admin welcome letmein monkey dragon master login hello shadow sunshine princess football baseball
superman batman iloveyou trustno freedom whatever secret summer winter spring autumn test guest root user default change changeme
example sample demo temp temporary service server database system manager company office pass word love angel jesus michael jordan
thomas daniel jessica ashley michelle charlie andrew robert george hunter soccer hockey tiger ranger buster killer pepper ginger
cookie cheese banana orange purple flower computer internet google mustang maverick phoenix falcon eagle diamond silver golden
monday friday january december london paris berlin madrid your my the here none null""".split()
GUESSES = {word: math.log10(position) for position, word in enumerate(COMMON_WORDS, 2)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
# Capital letters and look-alike signs count as the letter, at the price of one more choice each.
PLAIN = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ@4310$57!", "abcdefghijklmnopqrstuvwxyzaaeiosstl")
DATE = re.compile(r"(?=((?:19|20)\d\d(?:([-/.]?)\d\d?\2\d\d?)?|\d\d?([-/.]?)\d\d?\3(?:19|20)?\d\d))")
REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.S)
KEYS = {key: (row, column) for row, line in enumerate(("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"))
        for column, key in enumerate(line)}

# Letters that often follow each letter (the first of a group) in ordinary words.
FOLLOWERS = {group[0]: set(group[1:]) for group in """abcdgiklmnprstuvy baceilorsu cacehiklorstu dadeilorsu eacdefgilmnpqrstvwx faefiloru
gaehilnorsuy haeiorty iabcdefglmnoprstvxz keis ladeilostuy mabeimopsu nacdefgiklnostuv oabcdfgiklmnoprstuvw paehiloprstuy qu
racdefgiklmnoprstuy sacehiklopstuy tacehilmorstuy uabcegilmnoprst vaei waehinor xeipt yacdeilmnoprst ze""".split()}
LETTERS = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")
# Letters of other scripts are taken for words: people seldom choose them at random.
OTHER_SCRIPT = re.compile(r"[^\W\d_A-Za-z]{2,}")


def _words(value: str) -> Iterator[tuple[int, int, float]]:
    plain = value.translate(PLAIN)
    for start in range(len(plain)):
        for end in range(start + 2, min(start + LONGEST_WORD, len(plain)) + 1):
            if plain[start:end] in GUESSES:
                changed = sum(a != b for a, b in zip(plain[start:end], value[start:end]))
                yield start, end, GUESSES[plain[start:end]] + changed * math.log10(2)


def _wordlike(value: str) -> Iterator[tuple[int, int, float]]:
    """Four or more letters that follow each other as in ordinary words: a thousand guesses for four, twice as many for each further one."""
    for found in LETTERS.finditer(value):
        letters, start = found[0].lower(), 0
        for i in range(1, len(letters) + 1):
            if i == len(letters) or letters[i] not in FOLLOWERS.get(letters[i - 1], ()):
                if i - start >= 4:
                    yield found.start() + start, found.start() + i, 1.8 + 0.3 * (i - start)
                start = i
    for found in OTHER_SCRIPT.finditer(value):
        yield found.start(), found.end(), 1.8 + 0.1 * len(found[0])


def _dates(value: str) -> Iterator[tuple[int, int, float]]:
    for found in DATE.finditer(value):
        yield found.start(), found.end(1), 2.0 if len(found[1]) == 4 else math.log10(365 * 100)


def _repeats(value: str) -> Iterator[tuple[int, int, float]]:
    for found in REPEAT.finditer(value):
        yield found.start(), found.end(), len(found[1]) + math.log10(len(found[0]) / len(found[1]))


def _walks(value: str) -> Iterator[tuple[int, int, float]]:
    keys = [KEYS.get(sign) for sign in value.lower()] if value.isascii() else []
    start, turns, before = 0, 0, None
    for i in range(1, len(keys) + 1):
        here, last = keys[i] if i < len(keys) else None, keys[i - 1]
        step = (here[0] - last[0], here[1] - last[1]) if here and last else None
        if step and max(map(abs, step)) <= 1:
            turns, before = turns + (step != before), step
            continue
        if i - start >= 4:
            yield start, i, math.log10(len(KEYS) * (i - start)) + turns * math.log10(8)
        start, turns, before = i, 0, None


def guess_cost(value: str) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` needs; a brute-force character takes ten."""
    ending = defaultdict(list)
    for find in (_words, _wordlike, _dates, _repeats, _walks):
        for start, end, cost in find(value):
            ending[end].append((start, cost))
    best = [0.0]
    for end in range(1, len(value) + 1):
        best.append(min([best[end - 1] + 1, *(best[start] + cost for start, cost in ending[end])]))
    return best[-1]


def find_secrets(text: str | None, least_cost: float = LEAST_COST) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets, in code points, by start and then kind; a null text has none.

    Kinds: ``assign`` (value of 8 or more characters), ``access``, ``hex``,
    and ``value`` for a credential's value of at least 10**``least_cost``
    guesses. Spans of different kinds may overlap.
    """
    text, found = text or "", []
    small = text.lower()
    if any(hint in small for hint in HINTS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(*m.span(m.lastindex), 3) for m in CONTEXT.finditer(text)
                  if not NO_VALUE.fullmatch(m[m.lastindex]) and guess_cost(m[m.lastindex]) >= least_cost]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def mask(text: str | None, spans: list[tuple[int, int, str]], mark: str) -> str | None:
    """``text`` with every span, overlapping ones together, replaced by ``mark``."""
    if not spans:
        return text
    parts, done, covered = [], 0, -1
    for start, end, _ in spans:
        if start >= covered:
            parts += [text[done:start], mark]
        covered = done = max(covered, end)
    return "".join(parts) + text[done:]


def secret_spans(text: Column, least_cost: float = LEAST_COST) -> Column:
    """``find_secrets`` of a text column as an array of ``(start, end, kind)``, empty for null texts."""
    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t, least_cost)] for t in texts], dtype=object)
    return spans(text)


def mask_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", least_cost: float = LEAST_COST) -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced by ``mark``; all rows and other columns stay, null texts too."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t, find_secrets(t, least_cost), mark) for t in texts], dtype=object)
    return docs.withColumn(text_col, masked(text_col))


def span_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_cost: float = LEAST_COST) -> DataFrame:
    """Per document the number of spans of each fixed pattern, a digest of those, and all spans as text.

    A span is written ``kind:start:end``. One row per row of ``docs``, whatever else it holds.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text, least_cost)
            kinds = [kind for _, _, kind in spans]
            written = [f"{kind}:{start}:{end}" for start, end, kind in spans]
            base = ",".join(w for w, kind in zip(written, kinds) if kind != "value")
            rows.append((*(kinds.count(kind) for kind in KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), ",".join(written)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return docs.select(F.col(id_col).alias("doc_id"), digests(text_col).alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return span_digests(spark.read.parquet(table_path(data_dir, "documents")))

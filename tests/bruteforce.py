"""Plain-Python restatements of the loader rules, used to check the Spark jobs on small folders.

Deliveries are replayed one at a time with a Python set of held keys, exactly as the rules read;
nothing here is fast, and nothing here is used by the library.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from fractions import Fraction

import pandas as pd

LABEL = "Consumer Price Index (Base Month December 2023 = 100)"
NUMERIC = re.compile(r"[0-9]+(\.[0-9]+)?")
MONTH = re.compile(r"\s*([0-9]{4})\s+([A-Za-z]+)\s*")
NAMES = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
         "october", "november", "december"]
WORDS = {**{n: i + 1 for i, n in enumerate(NAMES)}, **{n[:3]: i + 1 for i, n in enumerate(NAMES)}}
MAX_INDEX = Fraction(9999999999, 100)


def fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).casefold()


def month_of(text):
    if text is None:
        return None
    m = MONTH.fullmatch(text)
    if not m or m.group(2).lower() not in WORDS:
        return None
    return dt.date(int(m.group(1)), WORDS[m.group(2).lower()], 1)


def is_numeric(text):
    return text is not None and NUMERIC.fullmatch(text) is not None


def round2(x: Fraction) -> Fraction:
    """Half away from zero to hundredths."""
    sign = -1 if x < 0 else 1
    return sign * Fraction(int(abs(x) * 100 + Fraction(1, 2)), 100)


def index_of(text) -> tuple[Fraction | None, bool]:
    v = round2(Fraction(text))
    return (None, True) if v > MAX_INDEX else (v, False)


def pct(cur, prev):
    if cur is None or prev is None or prev == 0:
        return None
    q = round2((Fraction(cur) - Fraction(prev)) / Fraction(prev) * 100)
    return None if abs(q) > Fraction(999999, 100) else q


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def qualifying(lines: pd.DataFrame, groups: pd.DataFrame) -> list[dict]:
    """Distinct lines of the chosen series with numeric text, a known group and a parsed month."""
    by_name = {fold(n): g for g, n in zip(groups.group_id, groups.group_name) if none(n) is not None}
    out = []
    for r in lines.drop_duplicates(["file_name", "landed_at", "line_no"]).to_dict("records"):
        label, group, text = none(r["statistic_label"]), none(r["commodity_group"]), none(r["value_text"])
        if label is None or fold(label) != fold(LABEL) or not is_numeric(text):
            continue
        gid = by_name.get(fold(group)) if group is not None else None
        month = month_of(none(r["month_year_text"]))
        if gid is None or month is None:
            continue
        value, overflow = index_of(text)
        out.append({"file_name": r["file_name"], "landed_at": r["landed_at"], "full_date": month,
                    "group_id": int(gid), "index_value": value, "overflow": overflow})
    return out


def replay(lines: pd.DataFrame, groups: pd.DataFrame, held: set, first_log_id: int):
    """Load deliveries in (landed_at, file_name) order; returns (runs, inserted {key: value})."""
    rows = qualifying(lines, groups)
    deliveries = sorted({(d.landed_at, d.file_name) for d in lines.itertuples()})
    by_delivery: dict = {}
    for r in rows:
        by_delivery.setdefault((r["landed_at"], r["file_name"]), []).append(r)
    held = set(held)
    inserted, runs = {}, []
    for seq, (landed_at, file_name) in enumerate(deliveries):
        fresh = [r for r in by_delivery.get((landed_at, file_name), []) if (r["full_date"], r["group_id"]) not in held]
        keys = [(r["full_date"], r["group_id"]) for r in fresh]
        failed = len(set(keys)) < len(keys) or any(r["overflow"] for r in fresh)
        if not failed:
            for r in fresh:
                inserted[(r["full_date"], r["group_id"])] = r["index_value"]
            held.update(keys)
        runs.append((file_name, landed_at, first_log_id + seq, "FAILED" if failed else "SUCCESS",
                     0 if failed else len(fresh)))
    return runs, inserted


def recalculated(series: list[tuple]) -> dict:
    """series of (group_id, order_key, row_key, value): row_key -> (mom, yoy) counting rows."""
    out, by_group = {}, {}
    for g, order, key, value in series:
        by_group.setdefault(g, []).append((order, key, value))
    for g, items in by_group.items():
        items.sort(key=lambda t: t[0])
        for i, (_, key, value) in enumerate(items):
            mom = pct(value, items[i - 1][2]) if i >= 1 else None
            yoy = pct(value, items[i - 12][2]) if i >= 12 else None
            out[key] = (mom, yoy)
    return out


def parse_csv(text: str) -> list[list]:
    """Rows of one landed CSV file: quoted fields, doubled quotes, unquoted \\N as NULL."""
    if text.startswith("﻿"):
        text = text[1:]
    rows, field, row, quoted, in_quotes, i = [], [], [], False, False, 0
    started = False
    while i < len(text):
        c = text[i]
        if in_quotes:
            if c == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    field.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                field.append(c)
        elif c == '"':
            in_quotes, quoted, started = True, True, True
        elif c == ",":
            row.append(_value(field, quoted))
            field, quoted = [], False
        elif c == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
            row.append(_value(field, quoted))
            rows.append(row)
            field, row, quoted, started = [], [], False, False
            i += 1
        else:
            field.append(c)
            started = True
        i += 1
    if started or field or row:
        row.append(_value(field, quoted))
        rows.append(row)
    return rows


def _value(chars, quoted):
    s = "".join(chars)
    return None if (not quoted and s == "\\N") else s


def published(lines: pd.DataFrame, groups: pd.DataFrame, read_line) -> dict:
    """key -> value of the line published last. ``read_line(label, text)`` gives what the line adds to its (month, group)
    key and its value, or None if it doesn't count."""
    by_name = {fold(n): int(g) for g, n in zip(groups.group_id, groups.group_name) if none(n) is not None}
    newest = {}
    for r in lines.to_dict("records"):
        label, text, group, month = (none(r[c]) for c in ("statistic_label", "value_text", "commodity_group", "month_year_text"))
        found = None if label is None or text is None else read_line(fold(label), text)
        if found is None or group is None or fold(group) not in by_name or month_of(month) is None:
            continue
        key = (month_of(month), by_name[fold(group)], *found[0])
        at = (r["exported_at"], r["landed_at"], r["file_name"], r["line_no"])
        if key not in newest or at > newest[key][0]:
            newest[key] = (at, found[1])
    return {key: value for key, (_, value) in newest.items()}


def index_line(base_label):
    """Reads lines of one index series for :func:`published`."""
    def read_line(label, text):
        if label != fold(base_label) or not is_numeric(text) or index_of(text)[1]:
            return None
        return (), index_of(text)[0]
    return read_line

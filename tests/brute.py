"""Plain-Python versions of the parsing and aggregation rules.

They work row by row on small inputs and serve as the independent answer
the Spark jobs are compared with.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
DATE = re.compile(r"([0-9]{1,2})_([0-9]{1,2})_([0-9]{4})")
TIME = re.compile(r"([0-9]{1,2})_([0-9]{1,2})_([0-9]{1,2})")
PLAIN_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]{0,16})?")
FLOAT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
PROSE_SEP = re.compile(r"[ \t\n\r\f]+")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def utf8_key(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def drop_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def _leap(y: int) -> bool:
    return (y % 4 == 0 and y % 100 != 0) or y % 400 == 0


def real_date(text: str | None):
    m = DATE.fullmatch(text or "")
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    days = [31, 29 if _leap(y) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    if 1 <= mo <= 12 and 1 <= d <= days[mo - 1]:
        return y, mo, d
    return None


def real_time(text: str | None):
    m = TIME.fullmatch(text or "")
    if not m:
        return None
    h, mi, s = (int(g) for g in m.groups())
    return (h, mi, s) if h <= 23 and mi <= 59 and s <= 59 else None


# ---------------------------------------------------------------- search log

def search_line(line: str):
    """(reason, records); a record is (date, time, ip, raw, (y,mo,d,h,mi,s), keywords)."""
    toks = [t for t in drop_cr(line).split(" ") if t]
    if len(toks) % 4:
        return "token_count", []
    recs = []
    for r in range(len(toks) // 4):
        d, t, ip, raw = toks[4 * r: 4 * r + 4]
        dd, tt = real_date(d), real_time(t)
        if dd is None:
            return "bad_date", []
        if tt is None:
            return "bad_time", []
        recs.append((d, t, ip, raw, dd + tt, [k for k in raw.split("+") if k]))
    return None, recs


def search_records(lines: list[dict]):
    """(file, offset, record, (y,mo,d,h,mi,s), ip, keywords)."""
    out = []
    for row in lines:
        reason, recs = search_line(row["line"])
        if reason is None:
            for i, rec in enumerate(recs):
                out.append((row["file"], row["offset"], i, rec[4], rec[2], rec[5]))
    return out


def search_rejects(lines: list[dict]):
    return sorted((r["file"], r["offset"], r["line"], search_line(r["line"])[0])
                  for r in lines if search_line(r["line"])[0] is not None)


def top_keywords(records, group, min_count=1):
    """{group: (keyword, n)} with ties to the smallest keyword."""
    counts: dict = defaultdict(Counter)
    groups = set()
    for rec in records:
        g = group(rec[3])
        groups.add(g)
        for kw in rec[5]:
            counts[g][kw] += 1
    out = {}
    for g in groups:
        c = counts.get(g)
        if not c:
            out[g] = (None, 0)
            continue
        kw, n = min(c.items(), key=lambda kv: (-kv[1], utf8_key(kv[0])))
        out[g] = (kw, n) if n >= min_count else (None, 0)
    return out


def slot_of(ts):
    return ts[3], 0 if ts[4] < 30 else 30


# ---------------------------------------------------------------- sales

def sales_line(line: str):
    f = drop_cr(line).split(" ")
    if len(f) < 6:
        return "field_count", None
    d, t = real_date(f[0]), real_time(f[1])
    if d is None:
        return "bad_date", None
    if t is None:
        return "bad_time", None
    if not PLAIN_DECIMAL.fullmatch(f[3]):
        return "bad_price", None
    if f[4] == "":
        return "empty_product", None
    if f[5] == "":
        return "empty_category", None
    return None, (d + t, f[2], Decimal(f[3]), f[4], f[5])


def sales(lines):
    out = []
    for r in lines:
        reason, v = sales_line(r["line"])
        if reason is None:
            out.append((r["file"], r["offset"]) + v)
    return out


def sales_rejects(lines):
    return sorted((r["file"], r["offset"], r["line"], sales_line(r["line"])[0])
                  for r in lines if sales_line(r["line"])[0] is not None)


# ---------------------------------------------------------------- listens, points, cities

def listen_line(line: str):
    f = drop_cr(line).rstrip(" ").split(" ")
    if len(f) != 5 or not all(re.fullmatch(r"[0-9]+", x) and int(x) <= LONG_MAX for x in f):
        return None
    return tuple(int(x) for x in f)


def point_line(line: str):
    f = drop_cr(line).split(" ")
    if len(f) < 2 or not (FLOAT.fullmatch(f[0]) and FLOAT.fullmatch(f[1])):
        return None
    x, y = float(f[0]), float(f[1])
    if x != x or y != y or abs(x) == float("inf") or abs(y) == float("inf"):
        return None
    return x, y


def city_line(line: str, names=("city", "ip1", "ip2")):
    toks = [t for t in drop_cr(line).split(" ") if t]
    if not toks:
        return "blank", None
    if len(toks) > len(names):
        return "too_many_tokens", None
    return None, tuple(toks + [None] * (len(names) - len(toks)))


def prefix(address: str | None, strip=True):
    if address is None:
        return None
    a = address.replace(" ", "") if strip else address
    parts = a.split(".")
    return f"{parts[0]}.{parts[1]}.0.0" if len(parts) >= 2 else None


# ---------------------------------------------------------------- matrices

def matrix_files(lines):
    """{file: (rows or None, reason, n_rows, n_cols, ragged)}."""
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file"]].append((r["offset"], r["line"]))
    out = {}
    for f, ls in by_file.items():
        ls.sort()
        parsed, reason = [], None
        for _, line in ls:
            body = line.rstrip(" ")
            fields = body.split(" ")
            if body == "":
                reason = reason or "empty_line"
            ok = all(re.fullmatch(r"-?[0-9]+", x) and LONG_MIN <= int(x) <= LONG_MAX for x in fields)
            if not ok and reason != "empty_line":
                reason = reason or "bad_field"
            parsed.append([int(x) for x in fields] if ok else None)
        sizes = [len(line.rstrip(" ").split(" ")) for _, line in ls]
        ragged = len(set(sizes)) > 1
        if reason is None and ragged:
            reason = "ragged"
        out[f] = (parsed if reason is None else None, reason, len(ls), sizes[0], ragged)
    return out


def matmul(a, b):
    n_in = len(b)
    res = []
    for row in a:
        out_row = []
        for j in range(len(b[0])):
            s = 0
            for t in range(n_in):
                term = row[t] * b[t][j]
                if not LONG_MIN <= term <= LONG_MAX:
                    return None
                s += term
            if not LONG_MIN <= s <= LONG_MAX:
                return None
            out_row.append(s)
        res.append(out_row)
    return res


def vector_text(v):
    if v is None:
        return None
    return "(" + "".join(f" {'null' if x is None else x} " for x in v) + ")"

"""A plain-Python statement of the export-line rules, used to check the Spark parser."""

from __future__ import annotations

import datetime
import re

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def split_line(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def is_int(v: str, lo_hi) -> bool:
    return re.fullmatch(r"-?[0-9]+", v) is not None and lo_hi[0] <= int(v) <= lo_hi[1]


def is_decimal(v: str) -> bool:
    return re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) is not None


def is_date(v: str) -> bool:
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) is None:
        return False
    try:
        datetime.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def convert(v, t):
    if v is None:
        return None
    if t in ("int", "bigint"):
        return int(v)
    if t == "double":
        return float(v)
    if t == "date":
        return datetime.date.fromisoformat(v)
    return v


def parse(lines, schema):
    """``lines``: iterable of (file, no, line).  Returns (valid rows, quarantine rows)."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    types = dict(schema)
    valid, bad = [], []
    for f, items in by_file.items():
        head = [clean(line) for n, line in items if n == 1]
        if not head:
            continue
        header_text = head[0]
        header = split_line(header_text)
        for n, line in items:
            text = clean(line)
            if n == 1 or text.strip() == "" or text == header_text:
                continue
            fields = split_line(text)
            if len(fields) != len(header):
                bad.append((f, n, "field_count", line))
                continue
            values = {h: (None if v in ("", "NA") else v) for h, v in zip(header, fields)}
            ok = True
            for h, v in values.items():
                t = types.get(h, "string")
                if v is None or t == "string":
                    continue
                good = {
                    "int": lambda x: is_int(x, INT32),
                    "bigint": lambda x: is_int(x, INT64),
                    "double": is_decimal,
                    "date": is_date,
                }[t](v)
                ok = ok and good
            if not ok:
                bad.append((f, n, "bad_value", line))
                continue
            valid.append((f, n) + tuple(convert(values.get(name), t) for name, t in schema))
    return valid, bad

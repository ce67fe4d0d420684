"""Plain-Python statement of the lake rules over a captured file listing,
using the standard csv module; a brute-force statement for the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

ROOT = "s3://dlh-hub-data/data/synth/mdm/"


def classify(path):
    if not path.startswith(ROOT):
        return None
    segs = path[len(ROOT):].split("/")
    hidden = any(s.startswith(("_", ".")) for s in segs)
    parts = [s for s in segs[1:-1] if "=" in s]
    return dict(
        table=segs[0], partition="/".join(parts),
        keys=[p.split("=", 1)[0] for p in parts], values=[p.split("=", 1)[1] for p in parts],
        is_data=not hidden and path.endswith(".csv") and len(segs) >= 2,
    )


def records(content):
    """[(start_line, fields)] with the header first; empty values are None."""
    text = content[1:] if content.startswith("﻿") else content
    reader = csv.reader(io.StringIO(text, newline=""))
    out, prev = [], 0
    for row in reader:
        start, prev = prev + 1, reader.line_num
        if row:
            out.append((start, [v if v != "" else None for v in row]))
    return out


def data_files(files):
    out = []
    for path, size, modified, content in files:
        c = classify(path)
        if c and c["is_data"]:
            out.append((path, size, modified, content, c))
    return out


def value(header, fields, name):
    if name not in header:
        return None
    i = header.index(name)
    return fields[i] if i < len(fields) else None


TYPE_RE = {
    "bigint": re.compile(r"[+-]?[0-9]+"),
    "double": re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"),
    "date": re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "timestamp": re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?"),
}


def fits(v, t):
    if t == "boolean":
        return v.lower() in ("true", "false")
    if t == "bigint":
        return bool(TYPE_RE["bigint"].fullmatch(v)) and -(2 ** 63) <= int(v) < 2 ** 63
    if t == "double":
        return bool(TYPE_RE["double"].fullmatch(v))
    if t == "date":
        if not TYPE_RE["date"].fullmatch(v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if t == "timestamp":
        m = TYPE_RE["timestamp"].fullmatch(v)
        if not m or not fits(m.group(1), "date"):
            return False
        if m.group(2):
            return int(m.group(3)) < 24 and int(m.group(4)) < 60 and int(m.group(5)) < 60
        return True
    return True


def infer(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    for t in ("boolean", "bigint", "double", "date", "timestamp"):
        if all(fits(v, t) for v in vals):
            return t
    return "string"

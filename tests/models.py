"""Plain-Python models of the text rules, for brute-force checks."""

from __future__ import annotations

import math
import re

import numpy as np

BLANKS = "".join(chr(c) for c in range(0x21))
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def split_fields(value: str) -> list[str]:
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_long(text: str | None):
    if text is None or not INTEGER.fullmatch(text):
        return None
    v = int(text)
    return v if -(1 << 63) <= v < (1 << 63) else None


def parse_double(text: str | None):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    return float(text.replace("Infinity", "inf"))


def parse_sensor(value: str, trim_ts: bool = True):
    f = split_fields(value)
    if len(f) < 3:
        return None
    ts = parse_long(f[1].strip(BLANKS) if trim_ts else f[1])
    t = parse_double(f[2].strip(BLANKS))
    if ts is None or t is None:
        return None
    return f[0], ts, t


def parse_people_message(text: str | None):
    if text is None:
        return None
    m = re.fullmatch(r"People\((.*)\)", text, flags=re.S)
    if not m:
        return None
    f = m.group(1).split(",")
    if len(f) != 3:
        return None
    i, s = parse_long(f[0]), parse_double(f[2])
    if i is None or s is None:
        return None
    return i, f[1], s


def java_double(x) -> str:
    """A double printed as the JVM prints it, with the shortest digits."""
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = np.format_float_positional(x, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    s = np.format_float_scientific(x, unique=True, trim="0", exp_digits=1)
    mant, exp = s.split("e")
    if mant.endswith("."):
        mant += "0"
    return f"{mant}E{int(exp)}"


def jvm_hash(s: str) -> int:
    h = 0
    b = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h

"""A plain-Python reading of landed envelopes, used as a brute-force check.

It follows the written rules directly, row by row, with no Spark involved:
payload text is JSON whose strings may use ' or " quotes; an array gives its
elements, a lone object one item, anything unreadable no item.
"""

from __future__ import annotations

import json
import re

_TOKEN = re.compile(r"""'((?:[^'\\]|\\.)*)'|"((?:[^"\\]|\\.)*)"|([^'"]+)""", re.S)
_INTEGER_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def epoch(stamp):
    if stamp is None or not _INTEGER_TEXT.match(stamp):
        return None
    value = int(stamp.strip())
    return value if -(2**63) <= value < 2**63 else None


def _single_to_double(raw: str) -> str:
    """The body of a single-quoted string as the body of a JSON string."""
    out, i = [], 0
    while i < len(raw):
        c = raw[i]
        if c == "\\" and i + 1 < len(raw):
            nxt = raw[i + 1]
            out.append("'" if nxt == "'" else c + nxt)
            i += 2
            continue
        out.append('\\"' if c == '"' else c)
        i += 1
    return "".join(out)


def _to_json(text: str) -> str:
    """Rewrite single-quoted strings as JSON strings; everything else is kept."""
    out = []
    for m in _TOKEN.finditer(text):
        if m.group(3) is not None:
            out.append(m.group(3))
        elif m.group(1) is not None:
            out.append('"' + _single_to_double(m.group(1)) + '"')
        else:
            out.append('"' + m.group(2) + '"')
    return "".join(out)


def _no_constants(name):
    raise ValueError(name)


def items(text):
    """Payload items as dicts (None for a null element), or None when unreadable."""
    if text is None:
        return None
    try:
        value = json.loads(_to_json(text), parse_constant=_no_constants)
    except (ValueError, TypeError):
        return None
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(v is None or isinstance(v, dict) for v in value):
        return value
    return None


def text_field(item, key):
    if item is None or key not in item or item[key] is None:
        return None
    v = item[key]
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def int32_field(item, key):
    if item is None:
        return None
    v = item.get(key)
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def order_lines(env: dict) -> list[tuple]:
    e = epoch(env["timestamp"])
    found = items(env["lineitems"])
    if e is None or not found:
        return []
    return [(env["event"], env["messageid"], env["userid"], env["orderid"],
             text_field(i, "productid"), int32_field(i, "quantity"), str(e)) for i in found]


def view_rows(env: dict) -> list[tuple]:
    e = epoch(env["timestamp"])
    products, sources = items(env["properties"]), items(env["context"])
    if e is None or not products or not sources:
        return []
    return [(str(e), env["event"], env["messageid"], env["userid"], text_field(p, "productid"),
             text_field(s, "source")) for p in products for s in sources]

"""A plain-Python statement of the delivery load rules, for testing.

It reads lines one by one with a character-level CSV reader and applies the
rules in order; it is slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

HEADER = "order_number,date,warehouse,client_type,product_line,quantity,unit_price,total,payment,payment_fee"
WIDTHS = {0: 10, 2: 10, 3: 20, 4: 255, 8: 20}
MONEY = re.compile(r"[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})")
INTEGER = re.compile(r"[+-]?\d+")
DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def split_csv(text):
    """Fields as (value, quoted) pairs, or None for a malformed line."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append((text[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


def value(field):
    text, quoted = field
    return None if (text == "" and not quoted) else text


def parse_date(s):
    if s is None:
        return None, True
    if not DATE.fullmatch(s):
        return None, False
    try:
        return dt.date.fromisoformat(s), True
    except ValueError:
        return None, False


def parse_int(s):
    if s is None:
        return None, True
    if not INTEGER.fullmatch(s):
        return None, False
    v = int(s)
    return (v, True) if -(2**31) <= v < 2**31 else (None, False)


def parse_money(s):
    if s is None:
        return None, True
    if not MONEY.fullmatch(s):
        return None, False
    return Decimal(s), True


def data_lines(landing):
    for file_name, line_no, line, landed_at in landing:
        text = line[:-1] if line.endswith("\r") else line
        if text == "" or text == HEADER:
            continue
        yield file_name, line_no, line, landed_at, text


def classify(landing, table_keys):
    """(accepted orders by key, quarantine rows) under the load rules."""
    quarantine = {}
    candidates = defaultdict(list)
    for file_name, line_no, line, landed_at, text in data_lines(landing):
        fields = split_csv(text)
        if fields is None or len(fields) != 10:
            quarantine[(file_name, line_no)] = (line, "field_count")
            continue
        v = [value(f) for f in fields]
        if v[0] is None or v[0] == "":
            quarantine[(file_name, line_no)] = (line, "missing_key")
            continue
        if any(v[i] is not None and len(v[i]) > w for i, w in WIDTHS.items()):
            quarantine[(file_name, line_no)] = (line, "too_long")
            continue
        date, ok = parse_date(v[1])
        if not ok:
            quarantine[(file_name, line_no)] = (line, "bad_date")
            continue
        qty, ok = parse_int(v[5])
        if not ok:
            quarantine[(file_name, line_no)] = (line, "bad_quantity")
            continue
        money = [parse_money(v[i]) for i in (6, 7, 9)]
        if not all(ok for _, ok in money):
            quarantine[(file_name, line_no)] = (line, "bad_number")
            continue
        if any(m is not None and abs(m) > Decimal("9999.99") for m, _ in money):
            quarantine[(file_name, line_no)] = (line, "overflow")
            continue
        if v[0] in table_keys:
            quarantine[(file_name, line_no)] = (line, "existing_key")
            continue
        order = (v[0], date, v[2], v[3], v[4], qty, money[0][0], money[1][0], v[8], money[2][0])
        candidates[v[0]].append(((landed_at, file_name, line_no), line, order))
    accepted = {}
    winners = {}
    for key, versions in candidates.items():
        versions.sort(key=lambda x: x[0])
        winner = versions[-1]
        accepted[key] = winner[2]
        winners[key] = winner[0]
        for version, line, _ in versions[:-1]:
            quarantine[(version[1], version[2])] = (line, "superseded")
    return accepted, quarantine, winners


def violations(landing, table_keys):
    counts = Counter()
    keys = Counter()
    for _, _, _, _, text in data_lines(landing):
        fields = split_csv(text)
        if fields is None or len(fields) != 10:
            counts[("*", "field_count")] += 1
            continue
        v = [value(f) for f in fields]
        if v[0] is None or v[0] == "":
            counts[("order_number", "null")] += 1
        else:
            keys[v[0]] += 1
        for i, name in ((0, "order_number"), (2, "warehouse"), (3, "client_type"), (4, "product_line"), (8, "payment")):
            if v[i] is not None and len(v[i]) > WIDTHS[i]:
                counts[(name, "too_long")] += 1
        for i, name, parse in ((1, "date", parse_date), (5, "quantity", parse_int), (6, "unit_price", parse_money),
                               (7, "total", parse_money), (9, "payment_fee", parse_money)):
            if v[i] not in (None, "") and not parse(v[i])[1]:
                counts[(name, "unparsable")] += 1
            if parse is parse_money and v[i] not in (None, ""):
                m, ok = parse(v[i])
                if ok and abs(m) > Decimal("9999.99"):
                    counts[(name, "overflow")] += 1
    dup = sum(n for k, n in keys.items() if n >= 2 or k in table_keys)
    if dup:
        counts[("order_number", "duplicate")] = dup
    return dict(counts)

"""A plain-Python reading of the CSV line rules, line by line, for comparison."""

from __future__ import annotations

FIELDS = [("PassengerId", "passenger_id", int), ("Survived", "survived", int),
          ("Pclass", "pclass", int), ("Name", "name", str), ("Sex", "sex", str),
          ("Age", "age", float), ("SibSp", "sibsp", int), ("Parch", "parch", int),
          ("Ticket", "ticket", str), ("Fare", "fare", float), ("Cabin", "cabin", str),
          ("Embarked", "embarked", str)]


def split(text: str):
    """Fields of one line, or None when a quote opens a field and never closes."""
    out, i, n = [], 0, len(text)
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
            j += 1
            if j < n and text[j] != ",":
                return None
            out.append(("q", "".join(buf)))
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            out.append(("p", text[i:j]))
            i = j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(("p", ""))
            return out


def _num(s: str, kind):
    s2 = s.strip()
    try:
        if kind is int:
            if not s2 or not (s2.lstrip("+-").isdigit()):
                return None
            return int(s2)
        return float(s2)
    except ValueError:
        return None


def read(lines):
    """(parsed rows by line_id, quarantine reasons by line_id) from (id, file, no, line)."""
    by_file = {}
    for lid, f, no, line in lines:
        by_file.setdefault(f, []).append((no, lid, line))
    parsed, bad = {}, {}
    for f, rows in by_file.items():
        rows.sort()
        header = None
        for no, lid, line in rows:
            t = line[:-1] if line.endswith("\r") else line
            if no == 1:
                t = t.lstrip("﻿") if t.startswith("﻿") else t
                header = [v for _, v in split(t)]
                continue
            if t == "":
                continue
            fields = split(t)
            if fields is None:
                bad[lid] = "unclosed_quote"
                continue
            if len(fields) != len(header):
                bad[lid] = "field_count"
                continue
            rec, bad_num = {}, False
            for h, out, kind in FIELDS:
                if h not in header:
                    rec[out] = None
                    continue
                v = fields[header.index(h)][1]
                v = None if v in ("", "NA") else v
                if v is not None and kind is not str:
                    x = _num(v, kind)
                    if x is None:
                        bad_num = True
                    v = x
                rec[out] = v
            if bad_num:
                bad[lid] = "bad_number"
            elif rec["passenger_id"] is None or rec["pclass"] is None or rec["name"] is None:
                bad[lid] = "missing_required"
            else:
                parsed[lid] = (f, rec)
    return parsed, bad

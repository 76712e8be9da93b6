"""A plain-Python reading of the landing CSV format, used as the expected answer.

It walks each line character by character, so it shares no code or regular
expressions with the Spark implementation it checks.
"""

from __future__ import annotations

import datetime as dt
import re

_MONTHS = {m: i + 1 for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])}


def split_line(text: str):
    """Fields of one line (None for an empty unquoted field), or None when quoting is broken."""
    fields = []
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                c = text[j]
                if c == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(c)
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            seg = text[i:] if j < 0 else text[i:j]
            fields.append(None if seg == "" else seg)
            if j < 0:
                return fields
            i = j + 1


def parse_time(s: str):
    utc = dt.timezone.utc
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=utc)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", s):
            return dt.datetime.strptime(s[:-1], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=utc)
        m = re.fullmatch(r"[A-Z][a-z]{2} ([A-Z][a-z]{2}) (\d{2}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT([+-])(\d{2})(\d{2})( \(.*\))?", s)
        if m and m.group(1) in _MONTHS:
            off = dt.timedelta(hours=int(m.group(8)), minutes=int(m.group(9)))
            tz = dt.timezone(off if m.group(7) == "+" else -off)
            local = dt.datetime(int(m.group(3)), _MONTHS[m.group(1)], int(m.group(2)),
                                int(m.group(4)), int(m.group(5)), int(m.group(6)), tzinfo=tz)
            return local.astimezone(utc)
    except ValueError:
        return None
    return None


def convert(value, type_name: str):
    """(ok, converted value) for one non-null field."""
    if type_name == "string":
        return True, value
    if value == "":
        return True, None
    if type_name in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?\d+", value):
            return False, None
        v = int(value)
        bits = 31 if type_name == "int" else 63
        return (-(2**bits) <= v < 2**bits), v
    if type_name == "double":
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", value):
            return False, None
        return True, float(value)
    if type_name == "timestamp":
        t = parse_time(value)
        return t is not None, t
    raise ValueError(type_name)


def load(lines, columns):
    """Expected rows and (kept, dropped, blank) counts per file.

    ``lines``: iterable of (file_name, line_no, line); ``columns``: list of
    (name, type_name) in declared order.
    """
    files: dict[str, list] = {}
    for f, no, line in lines:
        files.setdefault(f, []).append((no, line))
    rows, counts = [], {}
    for f, items in files.items():
        items.sort()
        header = None
        kept = dropped = blank = 0
        for no, line in items:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = split_line(text)
                continue
            if text == "":
                blank += 1
                continue
            fields = split_line(text)
            if fields is None or header is None or len(fields) != len(header):
                dropped += 1
                continue
            pos = {name: i for i, name in reversed(list(enumerate(header)))}
            if any(name not in pos for name, _ in columns):
                dropped += 1
                continue
            out, ok = [], True
            for name, type_name in columns:
                v = fields[pos[name]]
                if v is None:
                    out.append(None)
                    continue
                good, conv = convert(v, type_name)
                ok = ok and good
                out.append(conv)
            if ok:
                kept += 1
                rows.append(tuple(out))
            else:
                dropped += 1
        counts[f] = (kept, dropped, blank)
    return rows, counts

"""A plain state-machine CSV reader used as the brute-force reference in tests.

Fields are (text, quoted) pairs, so an unquoted empty field (NULL) and a quoted
empty field ('') stay apart. Records are returned with the line they start on.
"""

from __future__ import annotations


def parse(text: str):
    records, fields, buf = [], [], []
    quoted = in_quotes = False
    start_line, line = 1, 1
    i, n = 0, len(text)
    at_field_start = True
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                if ch == "\n":
                    line += 1
                buf.append(ch)
        elif ch == '"' and at_field_start:
            in_quotes = quoted = True
        elif ch == ",":
            fields.append(("".join(buf), quoted))
            buf, quoted, at_field_start = [], False, True
            i += 1
            continue
        elif ch == "\n":
            fields.append(("".join(buf), quoted))
            records.append((start_line, fields))
            fields, buf, quoted = [], [], False
            line += 1
            start_line = line
            at_field_start = True
            i += 1
            continue
        else:
            buf.append(ch)
        at_field_start = False
        i += 1
    fields.append(("".join(buf), quoted))
    records.append((start_line, fields))
    return records


def value(field):
    text, quoted = field
    if not quoted and text == "":
        return None
    return text


def render_field(v) -> str:
    if v is None:
        return ""
    if v == "" or any(c in v for c in ',"\n') or v != v.strip(" "):
        return '"' + v.replace('"', '""') + '"'
    return v


def render(records) -> str:
    return "\n".join(",".join(render_field(v) for v in rec) for rec in records)

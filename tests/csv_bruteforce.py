"""Brute-force landing of one CSV member with pandas, to check the Spark job."""

from __future__ import annotations

import io

import pandas as pd


def land_member(lines: list[str], columns: list[str], aliases: dict[str, str]) -> list[tuple]:
    """(n_linha, {column: value}) for each kept line, pandas' default CSV rules."""
    text = "\n".join(lines) + "\n"
    frame = pd.read_csv(io.BytesIO(text.encode("latin-1")), sep=";", encoding="latin-1", dtype=str,
                        on_bad_lines="skip", keep_default_na=True)
    frame.columns = [aliases.get(c.strip().upper(), c.strip().upper()) for c in frame.columns]
    out = []
    # pandas drops over-long rows, so line numbers come from the kept raw lines
    header_fields = _count(lines[0])
    numbers = [i + 1 for i, line in enumerate(lines) if i > 0 and line.strip(" ") != "" and _count(line) <= header_fields]
    assert len(frame) == len(numbers), (len(frame), len(numbers))
    for n, (_, row) in zip(numbers, frame.iterrows()):
        values = {}
        for c in columns:
            v = row[c.upper()] if c.upper() in frame.columns else None
            values[c] = None if (v is None or (isinstance(v, float) and pd.isna(v))) else v
        out.append((n, values))
    return out


def _count(line: str) -> int:
    inside, n = False, 1
    for ch in line:
        if ch == '"':
            inside = not inside
        elif ch == ";" and not inside:
            n += 1
    return n

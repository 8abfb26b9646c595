"""A plain-Python reading of season files, used as the expected result in tests.

It applies the ingest rules line by line on the driver, which is fine for the
small test tables and independent of the Spark implementation.
"""

from __future__ import annotations

import re

MEASURES = [
    "Major_Schemes_Sown", "Minor_Schemes_Sown", "Rainfed_Sown", "All_Schemes_Sown",
    "Major_Schemes_Harvested", "Minor_Schemes_Harvested", "Rainfed_Harvested", "All_Schemes_Harvested",
    "Major_Schemes_Yield", "Minor_Schemes_Yield", "Rainfed_Yield", "Average_Yield",
    "Nett_Extent_Harvested", "Total_Production",
]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def period(name):
    season = "Yala" if "Yala" in name else "Maha" if "Maha" in name else "Unknown"
    m = re.search(r"[0-9]{4}", name)
    year = int(m.group(0)) if (m and season != "Unknown") else None
    return season, year


def number(cell):
    if cell is None:
        return None
    text = cell.strip()
    return float(text) if NUMBER.match(text) else None


def parse(name, content):
    """Returns (reason, season, year, rows) for one file."""
    season, year = period(name)
    text = content.decode("utf-8", "replace")
    lines = re.split(r"\r?\n", text)
    if lines and lines[-1] == "":
        lines = lines[:-1]
    header = (lines[0] if lines else "").split(",")
    data = lines[1:]
    if len(content) == 0 or any(len(line.split(",")) > len(header) for line in data):
        return "unreadable", season, year, []
    if year is None:
        return "no_period", season, year, []
    if "District" not in header:
        return "no_district", season, year, []
    index = {c: header.index(c) for c in reversed(header)}
    rows = []
    for line in data:
        cells = line.split(",")

        def cell(c):
            i = index.get(c)
            return cells[i] if i is not None and i < len(cells) else None

        key = cell("District")
        if key is None or key in ("", "-", " ") or "SRI_LANKA" in key:
            continue
        row = {"District": key.strip().upper()}
        for c in MEASURES + ["Remarks"]:
            row[c] = number(cell(c))
        for total, parts in (("All_Schemes_Sown", MEASURES[0:3]), ("All_Schemes_Harvested", MEASURES[4:7])):
            if total not in index:
                vals = [row[p] for p in parts]
                row[total] = None if any(v is None for v in vals) else vals[0] + vals[1] + vals[2]
        row["Season"] = season
        row["Year"] = year
        row["Season_Year"] = f"{season}_{year}"
        rows.append(row)
    return None, season, year, rows

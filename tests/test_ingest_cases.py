"""Season files with dirty names, layouts and lines.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.sources import panel_store, season_files
from tests.season_parse_plain import parse

FULL = ",".join([spec.KEY, *spec.MEASURES])
NO_TOTALS = ",".join([spec.KEY, *[m for m in spec.MEASURES if m not in (spec.TOTAL_SOWN, spec.TOTAL_HARVESTED)]])
REORDERED = ",".join([spec.KEY, *spec.HARVESTED, spec.TOTAL_HARVESTED, *spec.SOWN, spec.TOTAL_SOWN, *spec.MEASURES[8:]])


def line(key, *values):
    return ",".join([key, *[str(v) for v in values]])


FILES = {
    "2031 Yala.csv": "\r\n".join(
        [
            FULL,
            line(" north ", 1, 2, 3, 6, 1, 2, 3, 6, 10, 10, 10, 4000, 5, 24),
            line("-", *range(14)),
            line("", *range(14)),
            line("SRI_LANKA", *range(14)),
            line("sri_lanka", *range(14)),
            line("Total", *range(14)),
            line("NORTH*", "-", "_", "", "n.a.", 1.5, 2, 3, 6.5, 10, 10, 10, 4000, 5, 24),
            "final,estimate",
        ]
    )
    + "\r\n",
    "Yala 2032.csv": FULL + "\n" + line("\tsouth\t", *range(14)),
    "2031-2032 Maha.csv": NO_TOTALS + "\n" + line("EAST", 1, 2, 3, 1, 2, 3, 9, 9, 9, 3000, 5, 18) + "\n"
    + line("WEST", 1, "-", 3, 1, 2, 3, 9, 9, 9, 3000, 5, 18) + "\n",
    "2031 - 2032 Maha.csv": REORDERED + "\n" + line("EAST", 1, 2, 3, 6, 10, 20, 30, 60, 9, 9, 9, 3000, 5, 18) + "\n",
    "2031_2032 Maha.csv": FULL + ",Remarks\n" + line("EAST", *range(14), "long free text") + "\n" + line("WEST", *range(14), "7") + "\n",
    "2031 yala.csv": FULL + "\n" + line("EAST", *range(14)) + "\n",
    "Yala.csv": FULL + "\n" + line("EAST", *range(14)) + "\n",
    "notes 2031.csv": FULL + "\n" + line("EAST", *range(14)) + "\n",
    "2031 Yala.txt": FULL + "\n" + line("EAST", *range(14)) + "\n",
    "2033 Yala.csv": "Area" + FULL[len("District") :] + "\n" + line("EAST", *range(14)) + "\n",
    "2034 Yala.csv": "",
    "2035 Yala.csv": FULL + "\n" + line("EAST", *range(15)) + "\n",
    "2036 Maha (1).csv": FULL + "\n" + line("EAST", 1, 2) + "\n",
}


@pytest.fixture(scope="module")
def landing(spark):
    when = dt.datetime(2031, 1, 1)
    rows = [(name, when, len(text.encode()), bytearray(text.encode())) for name, text in FILES.items()]
    return spark.createDataFrame(rows, season_files.LANDING_SCHEMA)


def test_period_tags(landing):
    tags = {r.file_name: (r.Season, r.Year, r.accepted) for r in season_files.file_period_tag(landing).collect()}
    assert tags["2031 Yala.csv"] == ("Yala", 2031, True)
    assert tags["Yala 2032.csv"] == ("Yala", 2032, True)
    for name in ("2031-2032 Maha.csv", "2031 - 2032 Maha.csv", "2031_2032 Maha.csv"):
        assert tags[name] == ("Maha", 2031, True)
    assert tags["2031 yala.csv"] == ("Unknown", None, False)
    assert tags["Yala.csv"] == ("Yala", None, False)
    assert tags["notes 2031.csv"] == ("Unknown", None, False)
    assert "2031 Yala.txt" not in tags


def test_rejects(landing):
    rejected = {r.file_name: r.reason for r in season_files.rejected_files(landing).collect()}
    assert rejected == {
        "2031 yala.csv": "no_period",
        "Yala.csv": "no_period",
        "notes 2031.csv": "no_period",
        "2033 Yala.csv": "no_district",
        "2034 Yala.csv": "unreadable",
        "2035 Yala.csv": "unreadable",
    }


def test_line_rules_and_keys(landing):
    rows = season_files.panel_rows(landing).filter("Year = 2031 AND Season = 'Yala'").collect()
    keys = sorted(r.District for r in rows)
    assert keys == ["FINAL", "NORTH", "NORTH*", "SRI_LANKA", "TOTAL"]
    starred = next(r for r in rows if r.District == "NORTH*")
    assert starred.Major_Schemes_Sown is None and starred.Minor_Schemes_Sown is None
    assert starred.Rainfed_Sown is None and starred.All_Schemes_Sown is None
    assert starred.Major_Schemes_Harvested == 1.5 and starred.All_Schemes_Harvested == 6.5
    footnote = next(r for r in rows if r.District == "FINAL")
    assert all(getattr(footnote, m) is None for m in spec.MEASURES)
    assert next(r for r in rows if r.District == "NORTH").Season_Year == "Yala_2031"


def test_tab_padded_key_is_trimmed(landing):
    assert season_files.panel_rows(landing).filter("Year = 2032").first().District == "SOUTH"


def test_missing_totals_are_derived(landing):
    maha = season_files.panel_rows(landing).filter("Year = 2031 AND Season = 'Maha'")
    east = maha.filter("District = 'EAST' AND Major_Schemes_Sown = 1").first()
    assert east.All_Schemes_Sown == 6.0 and east.All_Schemes_Harvested == 6.0
    west = maha.filter("District = 'WEST' AND Major_Schemes_Yield = 9").first()
    assert west.Minor_Schemes_Sown is None and west.All_Schemes_Sown is None


def test_columns_bind_by_name(landing):
    row = season_files.panel_rows(landing).filter("Major_Schemes_Sown = 10").first()
    assert row.Major_Schemes_Harvested == 1.0 and row.All_Schemes_Harvested == 6.0
    assert row.All_Schemes_Sown == 60.0 and row.Average_Yield == 3000.0


def test_remarks_parsed_like_measures(landing):
    remarks = {r.District: r.Remarks for r in season_files.panel_rows(landing).filter("Remarks IS NOT NULL").collect()}
    assert remarks == {"WEST": 7.0}


def test_short_lines_are_padded(landing):
    short = season_files.panel_rows(landing).filter("Year = 2036").first()
    assert short.Major_Schemes_Sown == 1.0 and short.Minor_Schemes_Sown == 2.0 and short.Total_Production is None


def test_report_counts_kept_lines(landing):
    report = {r.file_name: r.rows_kept for r in season_files.ingest_file_report(landing).collect()}
    assert report["2031 Yala.csv"] == 5
    assert sum(report.values()) == season_files.panel_rows(landing).count()


def test_matches_plain_python_reading(landing):
    expected = []
    for name, text in FILES.items():
        if name.endswith(".csv"):
            reason, _, _, rows = parse(name, text.encode())
            expected += rows
    got = season_files.panel_rows(landing).collect()
    assert len(got) == len(expected)
    as_set = sorted(str(sorted(r.asDict().items())) for r in got)
    assert as_set == sorted(str(sorted(r.items())) for r in expected)


def test_folder_names_are_decoded(spark, tmp_path):
    names = ["2031 Yala.csv", "2031-2032 Maha +rev.csv", "2031 Yala (1).csv", "notes.txt"]
    for name in names:
        (tmp_path / name).write_text(FULL + "\r\n" + line("EAST", *range(14)) + "\r\n")
    landing = season_files.landing_from_folder(spark, str(tmp_path))
    tags = {r.file_name: (r.Season, r.Year) for r in season_files.file_period_tag(landing).collect()}
    assert tags == {
        "2031 Yala.csv": ("Yala", 2031),
        "2031-2032 Maha +rev.csv": ("Maha", 2031),
        "2031 Yala (1).csv": ("Yala", 2031),
    }
    assert season_files.panel_rows(landing).count() == 3


def test_spread_landing_rows_give_the_same_panel(landing):
    spread = season_files.panel_rows(landing.repartition(7)).collect()
    assert sorted(map(str, spread)) == sorted(map(str, season_files.panel_rows(landing).collect()))


def test_lists_of_many_small_files_are_written_by_few_tasks(spark, tmp_path):
    text = (FULL + "\n" + line("NORTH", *range(14)) + "\n").encode()
    rows = [(f"Yala {2000 + i}.csv", dt.datetime(2024, 1, 1), len(text), text) for i in range(200)]
    cores = spark.sparkContext.defaultParallelism
    landing = spark.createDataFrame(rows, season_files.LANDING_SCHEMA).repartition(4 * cores)
    panel = panel_store.ingest(landing, *[str(tmp_path / name) for name in ("panel", "rejects", "report")])
    assert panel.count() == 200
    assert panel_store.snapshots.read_published(spark, str(tmp_path / "report")).count() == 200
    assert len(list(tmp_path.glob("report/*/data/part-*"))) <= cores


def test_saving_a_panel_makes_its_rows_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 100, 1, 4).select(
        F.col("id").cast("string").alias(spec.KEY), F.lit(spec.YALA).alias(spec.SEASON), F.col("id").cast("int").alias(spec.YEAR)
    )
    counted = rows.mapInArrow(count, rows.schema)
    assert panel_store.save_panel(counted, str(tmp_path / "panel")).count() == 100
    assert made.value == 100
    assert not counted.is_cached

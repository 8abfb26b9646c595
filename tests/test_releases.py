"""Current panel, its comparison with a saved one, and what is wrong in files, by figures worked by hand.

All files and figures are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators.model import TrainConfig
from harvestpanel.plans.releases import fingerprint, refresh_release
from harvestpanel.sources import file_checks, names, panel_store, releases, season_files

HEADER = ",".join((spec.KEY, *spec.MEASURES))


def line(name: str, yield_: object = 4000, production: object = 400, **cells: object) -> str:
    values = dict(zip(spec.MEASURES, (50, 30, 20, 100, 50, 30, 20, 100, 1, 1, 1, yield_, 100, production))) | cells
    return ",".join([name, *(str(values[m]) for m in spec.MEASURES)])


def landing(spark, *files: tuple[str, int, str]):
    """Files as (name, day they landed, text)."""
    rows = [(name, dt.datetime(2024, 1, day), len(text), bytearray(text.encode())) for name, day, text in files]
    return spark.createDataFrame(rows, season_files.LANDING_SCHEMA)


def text(*lines: str, header: str = HEADER) -> str:
    return "\r\n".join([header, *lines])


@pytest.fixture(scope="module")
def files(spark):
    return landing(
        spark,
        ("2020 Yala A+rev.csv", 5, text(line("north *", "-", 1), line("* provisional"), line("Total "), line("FINAL"))),
        ("2020 Yala A.csv", 2, text(line("NORTH", 4000), line("SOUTH", 3000), line("SRI_LANKA"))),
        ("2020 Yala A (1).csv", 2, text(line("SOUTH", 3100), line("EAST", 1), line("east\t", 2))),
        ("2021 Yala B.csv", 1, text(line("NORTH", 4400, 440, Nett_Extent_Harvested=110), line("WEST", production=7))),
    )


def test_the_file_that_landed_last_counts_whole(files):
    wanted = {
        ("NORTH", 2020): (None, "2020 Yala A+rev.csv"),
        ("SOUTH", 2020): (3000.0, "2020 Yala A.csv"),  # landed together: the greater name
        ("EAST", 2020): (2.0, "2020 Yala A (1).csv"),  # the later line
        ("NORTH", 2021): (4400.0, "2021 Yala B.csv"),
        ("WEST", 2021): (4000.0, "2021 Yala B.csv"),
    }
    for order in ("size_bytes", F.desc("file_name")):
        rows = releases.current_panel(files.orderBy(order)).collect()
        assert {(r.District, r.Year): (r.Average_Yield, r.file_name) for r in rows} == wanted
        assert len(rows) == len(wanted)


def test_changes_list_each_figure_once(spark, files):
    current = releases.current_panel(files).filter("Year = 2020").select(*spec.PANEL_COLUMNS)
    saved = current.filter("District <> 'EAST'").withColumn(spec.AVG_YIELD, F.when(F.col(spec.KEY) == "SOUTH", 2900.0).otherwise(F.lit(1.0)))
    again = saved.filter("District = 'SOUTH'").withColumn(spec.AVG_YIELD, F.lit(3000.0)).withColumn(spec.KEY, F.lit("SOUTH**"))
    rows = releases.panel_changes(saved.unionByName(again).unionByName(saved.withColumn(spec.KEY, F.lit("TOTAL"))), current).collect()
    found = {(r.District, r.measure): (r.old_values, r.new_value, r.change) for r in rows}
    assert found.pop(("SOUTH", spec.AVG_YIELD)) == ([2900.0, 3000.0], 3000.0, "changed")
    assert found.pop(("NORTH", spec.AVG_YIELD)) == ([1.0], None, "removed")
    assert {k[0] for k in found} == {"EAST"} and len(found) == len(spec.MEASURES)
    assert found["EAST", spec.AVG_YIELD] == ([], 2.0, "added")
    assert releases.panel_changes(current, current).count() == 0


def test_cell_issues(spark):
    short = ",".join(line("B").split(",")[:-2])
    no_totals = ",".join([spec.KEY, *spec.SOWN, spec.AVG_YIELD])
    found = file_checks.cell_issues(
        landing(
            spark,
            ("2020 Yala.csv", 1, text(line("A", "-", "n.a."), line("a ", "", "_"), line("A", " ", 5), line("SRI_LANKA", "-"), short)),
            ("2021 Yala.csv", 1, text("A,1,2,-,4", header=no_totals)),
            ("notes Yala.csv", 1, text(line("A", "-"))),
        )
    )
    rows = {(r.file_name[:4], r.District, r.measure): (r.issue, r.lines) for r in found.collect()}
    assert {k[1:]: v for k, v in rows.items() if k[0] == "2020"} == {
        ("A", spec.AVG_YIELD): ("missing", 3), ("A", spec.PRODUCTION): ("non_numeric", 2), ("B", spec.NET_HARVESTED): ("missing", 1), ("B", spec.PRODUCTION): ("missing", 1),
    }
    later = {k[2]: v for k, v in rows.items() if k[0] == "2021"}
    assert later.pop(spec.TOTAL_SOWN) == later.pop(spec.TOTAL_HARVESTED) == ("derived", 1)
    assert set(later) == set(spec.MEASURES) - {spec.SOWN[0], spec.SOWN[1], spec.AVG_YIELD, spec.TOTAL_SOWN, spec.TOTAL_HARVESTED}
    assert set(later.values()) == {("missing", 1)}


def test_total_lines_are_compared_with_their_districts(spark):
    lines = [line("A", production=400), line("B", production="-"), line("Total", production=450), line("sri_lanka", production=1), line("", production=9)]
    found = file_checks.total_line_gaps(landing(spark, ("2020 Yala.csv", 1, text(*lines)), ("2021 Yala.csv", 1, text(line("A")))))
    rows = {r.measure: (r.printed_total, r.district_sum, r.difference) for r in found.collect()}
    assert rows[spec.PRODUCTION] == (450.0, 400.0, -50.0)
    assert rows[spec.SOWN[0]] == (50.0, 100.0, 50.0)
    assert len(rows) == 10 == found.count()


def test_contradictions(spark):
    lines = [
        line("FINE", 4000, 400),
        line("SUM", 4000, 400, All_Schemes_Sown=102),
        line("AREA", 4000, 400, Rainfed_Harvested=22, All_Schemes_Harvested=102),
        line("MADE", 4000, 500),
        line("NONE", "-", 500, Major_Schemes_Sown="-"),
    ]
    rows = releases.contradictory_figures(releases.current_panel(landing(spark, ("2020 Yala.csv", 1, text(*lines))))).collect()
    assert {(r.District, r.check): (r.stated, r.implied) for r in rows} == {
        ("SUM", "sown_sum"): (102.0, 100.0), ("AREA", "rainfed_harvested"): (22.0, 20.0), ("AREA", "all_harvested"): (102.0, 100.0), ("MADE", "production"): (500.0, 400.0),
    }


def test_causes_add_up_to_the_change(spark, files):
    row = releases.production_change_causes(releases.current_panel(files)).first()
    # NORTH: 1 t on 100 ha, then 440 t on 110 ha; SOUTH and EAST (400 t each) are gone, WEST (7 t) is new.
    assert (row.Year, row.districts, row.previous_production, row.production) == (2021, 1, 801.0, 447.0)
    assert row.area_effect == pytest.approx(10 * (0.01 + 4) / 2)
    assert row.yield_effect == pytest.approx((4 - 0.01) * 210 / 2)
    assert row.other_effect == 7 - 800


def test_misspelt_names_rejoin_their_district(spark):
    years = {"KANDY": range(2004, 2020), "KANDA": range(2004, 2020), "GALLE": range(2004, 2020), "GALE": [2021], "GALLE *": [2022], "KANDX": [2021], "GALLEE": [2010], "* NOTE": [2023], "TOTAL": [2023]}
    rows = [(name, *[1.0] * 14, "Yala", year, f"Yala_{year}") for name, own in years.items() for year in own]
    panel = spark.createDataFrame(rows, ", ".join(f"{c} {panel_store.PANEL_TYPES[c]}" for c in spec.PANEL_COLUMNS))
    found = {r.reported_as: r.District for r in names.repair_district_names(panel).collect()}
    # KANDX is as near to KANDY as to KANDA, and GALLEE reports a season that GALLE has too.
    assert found == {"KANDY": "KANDY", "KANDA": "KANDA", "GALLE": "GALLE", "GALE": "GALLE", "GALLE *": "GALLE", "KANDX": "KANDX", "GALLEE": "GALLEE"}


def test_fingerprints_see_rows_not_their_order(spark):
    rows = [(1, None, "a"), (2, 3, None), (2, 3, None)]
    def name(rows):
        return fingerprint(spark.createDataFrame(rows, "a int, b int, c string"))

    assert name(rows) == name(rows[::-1])
    assert len({name(rows), name(rows[:2]), name([(None, 1, "a"), *rows[1:]]), name([(1, None, "b"), *rows[1:]])}) == 4


def test_a_release_redoes_only_what_is_out_of_date(spark, tmp_path):
    own = [(f"{year} {season}.csv", 1, text(*[line(f"D{i}", 3000 + 10 * i + year % 7, 400 + i + year % 5) for i in range(8)])) for year in range(2010, 2020) for season in spec.SEASONS]
    config = TrainConfig(forest_trees=2, forest_depth=3, boost_rounds=2, boost_depth=2)

    def actions(files):
        rows = refresh_release(landing(spark, *files), str(tmp_path), config).collect()
        return {r.output: r.action for r in rows}, {r.output: r.rows for r in rows}

    first, counts = actions(own)
    assert set(first.values()) == {"built"} and counts == {"panel": 160, "models": 160, "outlook": 10}
    assert set(actions([*own[::-1], ("2010 Yala (1).csv", 1, own[0][2])])[0].values()) == {"kept"}
    assert set(actions([*own, ("2010 Yala+rev.csv", 2, text(line("D1", 1)))])[0].values()) == {"rebuilt"}


def test_names_on_disk_are_taken_as_they_are(spark, tmp_path):
    own = ["2011 Yala [x] 100%.csv", "Yala%202005 2012.csv", "2011-2012 Maha+rev (1).csv"]
    for name in own:
        (tmp_path / name).write_text(text(line("A")))
    landed = season_files.landing_from_folder(spark, str(tmp_path))
    panel = panel_store.ingest(landed, *(f"{tmp_path}/out/{x}" for x in ("panel", "rejects", "report")), (*spec.INGEST_COLUMNS, "file_name"))
    assert {r.file_name: r.Year for r in panel.collect()} == {own[0]: 2011, own[1]: 2020, own[2]: 2011}

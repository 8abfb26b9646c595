"""The landing folder of season CSV files, turned into panel rows.

A landing table has one row per file: ``file_name, modified_at, size_bytes,
content``.  It can be a stored table or a folder read with Spark's
``binaryFile`` source (:func:`landing_from_folder`).

Each file is handled inside its own row: the text is split into lines, the
header is split into names, and every data line binds its cells to columns by
header name, so files with different column orders, missing total columns or
an extra remarks column are read correctly side by side.  Whether a file is
rejected, and how many of its lines survive, is decided from the same row with
array expressions.  Nothing is shuffled: a file's lines stay in the task that
read the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.functions.columns import parse_number, strip_text

LINE_BREAK = r"\r?\n"
FIRST_YEAR = r"([0-9]{4})"
CSV_SUFFIX = ".csv"

UNREADABLE = "unreadable"
NO_PERIOD = "no_period"
NO_DISTRICT = "no_district"

#: Total columns that are summed from three others in files that lack them.
SUMMED = {spec.TOTAL_SOWN: spec.SOWN, spec.TOTAL_HARVESTED: spec.HARVESTED}

LANDING_SCHEMA = "file_name string, modified_at timestamp, size_bytes bigint, content binary"


def landing_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A landing table from the files directly in ``folder``, under their names on disk."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return with_landing_columns(files)


def with_landing_columns(files: DataFrame) -> DataFrame:
    """Map ``binaryFile`` columns (path, modificationTime, length, content) to a landing table.

    ``path`` holds names as they are on disk, unlike the file metadata columns, which encode them.
    """
    return files.select(
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )


def period_columns(file_name: Column) -> tuple[Column, Column]:
    """Season and start year named by a file.

    Season is ``Yala`` if the name contains it, else ``Maha`` if it contains
    that, else ``Unknown`` (case-sensitive).  The year is the first run of four
    digits, and NULL when the season is unknown.
    """
    season = F.when(file_name.contains(spec.YALA), spec.YALA).when(file_name.contains(spec.MAHA), spec.MAHA).otherwise(
        "Unknown"
    )
    digits = F.regexp_extract(file_name, FIRST_YEAR, 1)
    year = F.when((season != "Unknown") & (digits != ""), digits.cast("int"))
    return season, year


def csv_files(landing: DataFrame) -> DataFrame:
    """Only files whose name ends in ``.csv`` (case-sensitive) are read."""
    return landing.filter(F.col("file_name").endswith(CSV_SUFFIX))


def file_period_tag(landing: DataFrame) -> DataFrame:
    """``file_name, Season, Year, accepted`` for every ``.csv`` file."""
    season, year = period_columns(F.col("file_name"))
    return (
        csv_files(landing)
        .select("file_name", season.alias(spec.SEASON), year.alias(spec.YEAR))
        .withColumn("accepted", F.col(spec.YEAR).isNotNull())
    )


def _cell(cells: Column, index: Column) -> Column:
    """The cell at a 1-based header index; NULL when the column is absent or the line is short."""
    return F.when(index > 0, F.try_element_at(cells, index.cast("int")))


def _keeps_line(district_cell: Column) -> Column:
    """Lines without a district, or naming the national total, are dropped."""
    return (
        district_cell.isNotNull()
        & ~district_cell.isin(*spec.NULL_SENTINELS)
        & ~district_cell.contains(spec.TOTAL_ROW_MARK)
    )


def parsed_files(landing: DataFrame) -> DataFrame:
    """One row per ``.csv`` file with its period, header, data lines, reject
    reason and the number of lines it contributes."""
    season, year = period_columns(F.col("file_name"))
    text = F.col("content").cast("string")
    raw = F.split(text, LINE_BREAK, -1)
    # A final empty piece only means the file ended with a line break.
    lines = F.when(F.element_at(raw, -1) == "", F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)
    files = csv_files(landing).select(
        "file_name",
        "modified_at",
        season.alias(spec.SEASON),
        year.alias(spec.YEAR),
        F.octet_length(F.col("content")).alias("_bytes"),
        lines.alias("_lines"),
    )
    files = files.withColumns(
        {
            "_header": F.split(F.coalesce(F.try_element_at(F.col("_lines"), F.lit(1)), F.lit("")), ",", -1),
            "_data": F.when(
                F.size("_lines") > 1, F.slice(F.col("_lines"), 2, F.size("_lines") - 1)
            ).otherwise(F.array().cast("array<string>")),
        }
    )
    width = F.size("_header")
    too_wide = F.exists(F.col("_data"), lambda line: F.size(F.split(line, ",", -1)) > width)
    reason = (
        F.when((F.col("_bytes") == 0) | too_wide, UNREADABLE)
        .when(F.col(spec.YEAR).isNull(), NO_PERIOD)
        .when(~F.array_contains(F.col("_header"), spec.KEY), NO_DISTRICT)
    )
    key_index = F.array_position(F.col("_header"), spec.KEY)
    kept = F.size(
        F.filter(F.col("_data"), lambda line: _keeps_line(_cell(F.split(line, ",", -1), key_index)))
    )
    return files.withColumns({"reason": reason, "rows_kept": kept.cast("long")})


def rejected_files(landing: DataFrame) -> DataFrame:
    """``file_name, reason`` for each ``.csv`` file the ingest skips."""
    return parsed_files(landing).filter(F.col("reason").isNotNull()).select("file_name", "reason")


def ingest_file_report(landing: DataFrame) -> DataFrame:
    """``file_name, Season, Year, rows_kept`` for each loaded file."""
    return (
        parsed_files(landing)
        .filter(F.col("reason").isNull())
        .select("file_name", spec.SEASON, spec.YEAR, "rows_kept")
    )


def panel_rows(landing: DataFrame) -> DataFrame:
    """The cleaned panel rows of all loaded files, repeats kept.

    Cells bind to columns by header name; a column a file lacks is NULL,
    except that a missing total sown or harvested column is the sum of its
    three scheme columns.  A measure is a number only when its trimmed text is
    a plain signed decimal.  The district is upper-cased and trimmed after the
    line rules have been applied to its raw text.  Each step is a named column,
    so every cell is extracted and parsed once.
    """
    return lines_to_rows(parsed_files(landing))


def raw_lines(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The data lines of all loaded files, from the output of :func:`parsed_files`.

    One row per line: the file's ``carry`` columns and period, the line's number
    from 0, its cells as text in ``_raw_<column>`` (NULL when the file lacks the
    column or the line is too short), whether the file has each column in
    ``_has_<column>``, and ``_kept``, whether the ingest keeps the line.

    Rejected files contribute no lines through the generator itself rather
    than through a filter, which would be pushed into the scan and repeat the
    parse there.  Lines are parsed where their file was read; a caller with few
    large splits can repartition the landing table first.
    """
    wanted = (spec.KEY, *spec.MEASURES, spec.REMARKS)
    indexes = [F.array_position(F.col("_header"), c).alias(f"_i_{c}") for c in wanted]
    accepted_lines = F.when(F.col("reason").isNull(), F.col("_data"))
    lines = files.select(*carry, spec.SEASON, spec.YEAR, *indexes, F.posexplode(accepted_lines).alias("line", "_line"))
    cells = lines.select(
        *carry, spec.SEASON, spec.YEAR, "line", F.split(F.col("_line"), ",", -1).alias("_cells"), *[F.col(f"_i_{c}") for c in wanted]
    )
    raw = cells.select(
        *carry,
        spec.SEASON,
        spec.YEAR,
        "line",
        *[_cell(F.col("_cells"), F.col(f"_i_{c}")).alias(f"_raw_{c}") for c in wanted],
        *[(F.col(f"_i_{c}") > 0).alias(f"_has_{c}") for c in spec.MEASURES],
    )
    return raw.withColumn("_kept", F.coalesce(_keeps_line(F.col(f"_raw_{spec.KEY}")), F.lit(False)))


def line_values(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Panel rows from raw lines, behind their ``carry`` columns."""
    parsed = lines.select(
        *carry,
        F.upper(strip_text(F.col(f"_raw_{spec.KEY}"))).alias(spec.KEY),
        *[parse_number(F.col(f"_raw_{c}")).alias(c) for c in (*spec.MEASURES, spec.REMARKS)],
        spec.SEASON,
        spec.YEAR,
        *[f"_has_{c}" for c in SUMMED],
    )
    totals = parsed.withColumns(
        {
            total: F.when(F.col(f"_has_{total}"), F.col(total)).otherwise(F.col(parts[0]) + F.col(parts[1]) + F.col(parts[2]))
            for total, parts in SUMMED.items()
        }
    )
    return totals.select(
        *carry,
        spec.KEY,
        *spec.MEASURES,
        spec.REMARKS,
        spec.SEASON,
        F.col(spec.YEAR).cast("int").alias(spec.YEAR),
        F.concat_ws("_", F.col(spec.SEASON), F.col(spec.YEAR).cast("string")).alias(spec.SEASON_YEAR),
    )


def lines_to_rows(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Panel rows from the output of :func:`parsed_files`, behind their ``carry`` columns (``line`` among them, if wanted)."""
    return line_values(raw_lines(files, tuple(c for c in carry if c != "line")).filter("_kept"), carry)


def chronological(panel: DataFrame) -> DataFrame:
    """Panel rows ordered by year, Yala before Maha, then district."""
    rank = F.when(F.col(spec.SEASON) == spec.YALA, 0).when(F.col(spec.SEASON) == spec.MAHA, 1).otherwise(2)
    return panel.orderBy(F.col(spec.YEAR), rank, F.col(spec.KEY))

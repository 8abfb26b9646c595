"""Names and constants of the seasonal panel data model.

The panel has one row per district line of a season report: a district key,
fourteen area/yield/production measures, and the season and year the report
covers.  Everything that depends on a column name or a fixed rate lives here so
that operators never spell a literal twice.
"""

from __future__ import annotations

KEY = "District"
SEASON = "Season"
YEAR = "Year"
SEASON_YEAR = "Season_Year"

# Seasons in calendar order within a year: Yala starts the year, Maha follows.
YALA = "Yala"
MAHA = "Maha"
SEASONS = (YALA, MAHA)

# The fourteen measures of a season report, in report order.
SOWN = ("Major_Schemes_Sown", "Minor_Schemes_Sown", "Rainfed_Sown")
TOTAL_SOWN = "All_Schemes_Sown"
HARVESTED = ("Major_Schemes_Harvested", "Minor_Schemes_Harvested", "Rainfed_Harvested")
TOTAL_HARVESTED = "All_Schemes_Harvested"
SCHEME_YIELDS = ("Major_Schemes_Yield", "Minor_Schemes_Yield", "Rainfed_Yield")
AVG_YIELD = "Average_Yield"
NET_HARVESTED = "Nett_Extent_Harvested"
PRODUCTION = "Total_Production"

MEASURES = (
    *SOWN,
    TOTAL_SOWN,
    *HARVESTED,
    TOTAL_HARVESTED,
    *SCHEME_YIELDS,
    AVG_YIELD,
    NET_HARVESTED,
    PRODUCTION,
)

# Eight area columns that a request may supply.
AREAS = (*SOWN, TOTAL_SOWN, *HARVESTED, TOTAL_HARVESTED)

# Free-text column some season files carry; parsed like a measure.
REMARKS = "Remarks"

PANEL_COLUMNS = (KEY, *MEASURES, SEASON, YEAR, SEASON_YEAR)
INGEST_COLUMNS = (KEY, *MEASURES, REMARKS, SEASON, YEAR, SEASON_YEAR)

# Derived feature columns.
EFFICIENCY = "Harvest_Efficiency"
MAJOR_RATIO = "Major_Scheme_Ratio"
RAINFED_RATIO = "Rainfed_Ratio"
IS_YALA = "Is_Yala"
IS_MAHA = "Is_Maha"
YEAR_OFFSET = "Years_Since_2004"
KEY_CODE = "District_Encoded"

FEATURE_TABLE_COLUMNS = (
    *PANEL_COLUMNS,
    EFFICIENCY,
    MAJOR_RATIO,
    RAINFED_RATIO,
    IS_YALA,
    IS_MAHA,
    YEAR_OFFSET,
)

ORIGIN_YEAR = 2004

# Model inputs in the order the models see them, then the two targets.
MODEL_FEATURES = (
    *SOWN,
    *HARVESTED,
    EFFICIENCY,
    MAJOR_RATIO,
    RAINFED_RATIO,
    IS_YALA,
    IS_MAHA,
    YEAR_OFFSET,
    KEY_CODE,
)
TARGETS = (AVG_YIELD, PRODUCTION)
TARGET_NAMES = {AVG_YIELD: "yield", PRODUCTION: "production"}

# Ratios used when scoring a request whose total sown area is missing or not
# positive: harvest efficiency, major-scheme share, rainfed share.
REQUEST_RATIO_DEFAULTS = (0.9, 0.5, 0.3)

# Cell text that means "no value" in a season file.
NULL_SENTINELS = ("", "-", " ")
# National total lines are dropped when the key contains this (case-sensitive).
TOTAL_ROW_MARK = "SRI_LANKA"

# Scenario defaults for a district with no history: major, minor and rainfed
# sown area, and harvest efficiency.
SCENARIO_DEFAULTS = (20000, 10000, 5000, 0.9)
# Fixed harvest rates of the setup check: major, minor, rainfed, and the rate
# applied to total sown area for the total harvested area.
SETUP_RATES = (0.9, 0.9, 0.8, 0.88)
SETUP_SEASON = YALA
SETUP_YEAR = 2024

# Forecast profile of a series with no history.
COLD_START = {
    "n": 0,
    "slope": 0.0,
    "intercept": 3500.0,
    "trend_type": "linear",
    "yield_std": 300.0,
    "production_std": 8000.0,
    "step_std": 200.0,
    "residual_std": 250.0,
    "autocorr_1": 0.3,
    "autocorr_2": 0.1,
    "season_effect": 0.0,
}

# Mean harvest efficiency per scheme when projecting harvested areas forward,
# with the spread of its random draw: (mean, std) for major, minor, rainfed.
PROJECTED_EFFICIENCY = ((0.92, 0.04), (0.90, 0.05), (0.85, 0.07))
EFFICIENCY_BOUNDS = (0.6, 0.98)
# Shared random scaling of sown area per step: std and clamp bounds.
AREA_FACTOR_STD = 0.015
AREA_FACTOR_BOUNDS = (0.9, 1.1)
MIN_FORECAST_YIELD = 100.0
BAND_Z = 1.96

# Cycle lengths searched in a yield series, and the fewest points to search.
CYCLE_LENGTHS = (3, 4, 5, 6, 7)
MIN_CYCLE_POINTS = 8
# A quadratic trend replaces the line when its R squared is higher by more than this.
POLYNOMIAL_MARGIN = 0.05

# Anomaly thresholds a user can pick, and the default.
DEFAULT_THRESHOLD = 0.3
THRESHOLD_CHOICES = (0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50)

SEED = 42
TEST_FRACTION = 0.2

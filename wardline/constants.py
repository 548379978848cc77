"""Study constants.  Every job takes these as parameters; these are the defaults."""

import datetime as _dt

# Start of the "during" period: activity on or after this date is compared
# with activity before it.
CUTOFF = _dt.date(2020, 3, 23)

# The record system went live on this date; earlier admissions are set aside.
GO_LIVE = _dt.date(2019, 4, 19)

# First day of the occupancy and series window.
WINDOW_START = _dt.date(2019, 4, 23)

# Admission window of the study cohort, both ends included, as wall-clock times.
COHORT_START = _dt.datetime(2019, 4, 23, 0, 0, 0)
COHORT_END = _dt.datetime(2020, 9, 6, 0, 0, 0)

# Public holidays of England for 2019 and 2020.
HOLIDAYS = (
    "2019-01-01", "2019-04-19", "2019-04-22", "2019-05-06",
    "2019-05-27", "2019-08-26", "2019-12-25", "2019-12-26",
    "2020-01-01", "2020-04-10", "2020-04-13", "2020-05-08",
    "2020-05-25", "2020-08-31", "2020-12-25", "2020-12-28",
)

# Substrings (case-sensitive) that mark non-drug products in the order table.
ORDER_BLOCKLIST = (
    "DUMMY DRUG",
    "METHOTREXATE LEVEL",
    "BREAST MILK",
    "DELIVERY",
    "TABLET CUTTER",
    "ANCILLARIES AND FRIDGE",
    "LSD PUMP RENTAL",
    "LANCETS",
    "TABLET CRUSHER",
)

# Substrings (case-sensitive) that mark non-drug products among administrations.
ADMIN_BLOCKLIST = ("DUMMY DRUG", "METHOTREXATE LEVEL")

# Therapeutic classes left out of order linking; NULL classes are kept.
EXCLUDED_ORDER_CLASSES = (
    "Parenteral nutrition",
    "Miscellaneous aids & materials for diagnostic procedures",
    "Ingredient",
    "Hypodermic equipment",
)

# Keyword imputation of missing drug classes: substring -> label, and which
# class levels the keyword fills.
NUTRITION_LABEL = "Parenteral nutrition"
NUTRITION_KEYWORD_ALL_LEVELS = "PN"
NUTRITION_KEYWORD_THERAPEUTIC = "PARENTERAL"

# Label for lumped and missing categories.
OTHER_LEVEL = "Other/missing"

# Thresholds.
TOP_SPECIALITIES = 20
MIN_LEVEL_ROWS = 1000
MAX_AGE_YEARS = 25
SHORT_STAY_MINUTES = 60
ROLLING_ROWS = 7
DAYS_PER_YEAR = 365.25

# Class labels derived from length of stay.
DAY_CASE = "Day Case"
INPATIENT = "Inpatient"

# English weekday names, Sunday first (the order of Spark's dayofweek, 1..7).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Display labels of the weekly activity measures.
WEEKLY_LABELS = {
    "weekly_admissions": "Admissions in the week",
    "weekly_discharges": "Discharges in the week",
    "weekly_bed_nights": "Nights spent in hospital",
    "weekly_bed_days": "Days spent in hospital",
    "weekly_drugs_given": "Doses given",
    "weekly_theatre": "Theatre cases",
    "drugs_per_bed_days": "Doses per 1,000 bed days or day cases",
    "theatre_encounters_per_bed_days": "Theatre cases per 1,000 bed days or day cases",
}

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

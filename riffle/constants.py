"""Domain constants: analyte names, the bathing-water standard and window rules."""

# Analyte names exactly as the monitoring service writes them.
ECOLI = "Escherichia coli"
ENTEROCOCCUS = "Enterococcus"

# StatisticalBaseCode a lab uses for a geometric mean it stored itself.
PRECOMPUTED_CODE = "Geometric Mean"

# Water-quality standard for E. coli, MPN per 100 ml.
STANDARD_MPN = 126.0

# Trailing window: samples dated d-29 through d, and the sample count a mean uses.
WINDOW_DAYS = 30
WINDOW_SAMPLES = 5

# Reporting defaults: the period and value ranges of the published charts.
REPORT_START = "2009-10-01"
REPORT_END = "2023-09-30"
GEOMEAN_CHART_MAX = 500.0
SAMPLE_CHART_MAX = 2500.0
INTERACTIVE_VIEW_MAX = 1250.0

# Unit the geometric mean assumes all E. coli results share.
EXPECTED_UNIT = "MPN/100ml"

# Number of marker styles in the chart palettes.
LEGEND_STYLES = 10

# Status of a rolling-mean grid cell, in the order the rules are tried.
TOO_FEW = "too_few"
TOO_MANY_DATES = "too_many_dates"
MISSING_VALUE = "missing_value"
NON_POSITIVE = "non_positive"
EXACT = "exact"
TRIMMED = "trimmed"
STATUSES = (TOO_FEW, TOO_MANY_DATES, MISSING_VALUE, NON_POSITIVE, EXACT, TRIMMED)

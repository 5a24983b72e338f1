"""Column names, bounds and tokens of the music-catalogue preset.

Operators take these as keyword defaults, so the same code runs on any
table with a time key and numeric measures.
"""

# The nine audio features studied over time, in report order.
FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
)

# Model inputs: the nine features, then duration and release year.
MODEL_FEATURES = FEATURES + ("duration_ms", "year")
TARGET = "popularity"

# Canonical 14-column track layout.
CANONICAL_COLUMNS = ("artists", "name", "duration_ms", "year") + FEATURES + ("popularity",)

# The twelve audio columns delivered by both feature providers, in payload order.
AUDIO_COLUMNS = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
)
AUDIO_INT_COLUMNS = ("key", "mode", "time_signature")

# Text values that mean "missing" in the historical export.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A")

YEAR_MIN = 1980
YEAR_MAX = 2025
HISTORY_END = 2020  # last year of the historical export range used at ingest
RECENT_START = 2021  # first year of rows landed from the web catalogue
ERA_CUTOFF = 2010  # first year of the "streaming era"

# Clip bounds applied to all rows of the clean table.
UNIT_FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "speechiness",
    "valence",
)
LOUDNESS_BOUNDS = (-60.0, 0.0)
POPULARITY_BOUNDS = (0.0, 100.0)
# Historical values strictly outside these bounds are replaced by the historical median.
TEMPO_BOUNDS = (30.0, 250.0)
DURATION_BOUNDS = (10000.0, 3600000.0)

# Feature pairs whose correlation is tracked across periods.
TRACKED_PAIRS = (
    ("energy", "loudness"),
    ("energy", "acousticness"),
    ("danceability", "tempo"),
    ("valence", "energy"),
    ("acousticness", "liveness"),
)

SEED = 42
SIGNIFICANCE = 0.05

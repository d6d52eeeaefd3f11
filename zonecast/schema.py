"""Column names, roles and the declared training schema.

These are the fixed facts of the player-statistics data model: the 29 training
columns in file order, which of them are dropped when the modelling view is
built, the 16 model features in vector order and the label.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 training columns in declared (file) order with their Spark types.
# killPoints is text in the declared layout; everything else numeric is double.
TRAINING_FIELDS: list[tuple[str, str]] = [
    ("Id", "string"),
    ("groupId", "string"),
    ("matchId", "string"),
    ("assists", "double"),
    ("boosts", "double"),
    ("damageDealt", "double"),
    ("DBNOs", "double"),
    ("headshotKills", "double"),
    ("heals", "double"),
    ("killPlace", "double"),
    ("killPoints", "string"),
    ("kills", "double"),
    ("killStreaks", "double"),
    ("longestKill", "double"),
    ("matchDuration", "double"),
    ("matchType", "string"),
    ("maxPlace", "double"),
    ("numGroups", "double"),
    ("rankPoints", "double"),
    ("revives", "double"),
    ("rideDistance", "double"),
    ("roadKills", "double"),
    ("swimDistance", "double"),
    ("teamKills", "double"),
    ("vehicleDestroys", "double"),
    ("walkDistance", "double"),
    ("weaponsAcquired", "double"),
    ("winPoints", "double"),
    ("winPlacePerc", "double"),
]

TRAINING_COLUMNS: list[str] = [name for name, _ in TRAINING_FIELDS]
STRING_COLUMNS: list[str] = [n for n, t in TRAINING_FIELDS if t == "string"]
DOUBLE_COLUMNS: list[str] = [n for n, t in TRAINING_FIELDS if t == "double"]

TRAINING_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType() if kind == "string" else T.DoubleType(), True)
        for name, kind in TRAINING_FIELDS
    ]
)

ID_COLUMNS = ["Id", "groupId", "matchId"]

# First drop: identifiers, external ratings and columns judged misleading.
FIRST_DROP = ["Id", "groupId", "matchId", "killPoints", "rankPoints", "winPoints", "longestKill", "matchType"]
# Second drop: columns found to carry little signal during exploration.
SECOND_DROP = ["matchDuration", "maxPlace", "numGroups", "teamKills"]

# The 16 model features in vector order.
FEATURES = [
    "assists",
    "boosts",
    "damageDealt",
    "DBNOs",
    "headshotKills",
    "heals",
    "killPlace",
    "kills",
    "killStreaks",
    "revives",
    "rideDistance",
    "roadKills",
    "swimDistance",
    "vehicleDestroys",
    "walkDistance",
    "weaponsAcquired",
]
LABEL = "winPlacePerc"
PREDICTION = "Prediction_WP"
MODELLING_COLUMNS = FEATURES + [LABEL]

# Candidates looked at during exploration: paired with the label row by row.
PAIR_CANDIDATES = ["walkDistance", "killPlace", "matchDuration", "maxPlace", "numGroups", "teamKills"]
# Candidates screened for a linear relation to the label.
SCREEN_CANDIDATES = FEATURES + SECOND_DROP

# Whole-number count columns and distance columns of the data dictionary.
COUNT_COLUMNS = [
    "assists",
    "boosts",
    "DBNOs",
    "headshotKills",
    "heals",
    "kills",
    "killStreaks",
    "revives",
    "roadKills",
    "teamKills",
    "vehicleDestroys",
    "weaponsAcquired",
]
DISTANCE_COLUMNS = ["longestKill", "rideDistance", "swimDistance", "walkDistance"]

# Seed of the original split and of every seeded step.
SEED = 20583761
TEST_FRACTION = 0.15
NUM_FOLDS = 3

# Names of the SQL views the modelling flow registers.
MODELLING_VIEW = "project_dataset"
RESIDUALS_VIEW = "ridge_residuals"

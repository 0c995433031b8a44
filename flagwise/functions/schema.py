"""Names of the indicator table's columns and of the four interventions."""

from __future__ import annotations

# Feature columns of the standard indicator table, in model order.
FEATURES = [f"ind_{i:02d}" for i in range(1, 12)]

# Feature columns of the wide variant (thirteen indicators).
WIDE_FEATURES = [f"ind_{i:02d}" for i in range(1, 14)]

# The four intervention labels as typed columns, first is the most significant bit.
LABELS = ["peer_work", "reflection", "additional_resources", "reminders"]

# The same four labels as they are spelled in CSV headers and JSON responses.
LABEL_NAMES = ["Peer-Work", "Reflection", "Additional-Resources", "Reminders"]

# CSV header spelling -> typed column name.
LABEL_COLUMN = dict(zip(LABEL_NAMES, LABELS))

# Housing regression table: eight features in model order, then the target.
HOUSING_FEATURES = [
    "longitude",
    "latitude",
    "housingMedianAge",
    "totalRooms",
    "totalBedrooms",
    "population",
    "households",
    "medianIncome",
]
HOUSING_TARGET = "medianHouseValue"

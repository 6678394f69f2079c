"""Column roles of the passenger satisfaction survey."""

from __future__ import annotations

# The 17 model features, in the order models and reports use them.
FEATURES = [
    "age",
    "flight_distance",
    "inflight_wifi_service",
    "departure_arrival_time_convenient",
    "ease_of_online_booking",
    "gate_location",
    "food_and_drink",
    "online_boarding",
    "seat_comfort",
    "inflight_entertainment",
    "on_board_service",
    "leg_room_service",
    "baggage_handling",
    "checkin_service",
    "inflight_service",
    "cleanliness",
    "departure_delay_minutes",
]

LABEL = "satisfaction"

# Cleaned label values a model is trained on.
CLASSES = ["satisfied", "dissatisfied"]

# Identifiers, descriptive columns and the arrival delay, removed before profiling.
PROFILE_DROP = ["row", "id", "gender", "customer_type", "type_of_travel", "travel_class", "arrival_delay_minutes"]

# Numeric columns that are never features.
NON_FEATURE_NUMERIC = ["row", "id", "arrival_delay_minutes"]

# Seed of the train/test split, hashed together with the respondent id.
SPLIT_SEED = 13156123
TRAIN_SHARE = 0.8

SURVEY = "passenger_survey"
SCORED = "scored_responses"
CSV_LINES = "survey_csv_lines"
FIELDS = "survey_fields"

MODEL_NAMES = ["logistic_regression", "naive_bayes", "linear_svm", "decision_tree"]

# Columns of a raw CSV export and their types: the survey table without the
# export row number and the arrival time, in table order.
EXPORT_SCHEMA = [
    ("id", "bigint"),
    ("flight_no", "string"),
    ("flight_date", "date"),
    ("gender", "string"),
    ("customer_type", "string"),
    ("age", "int"),
    ("type_of_travel", "string"),
    ("travel_class", "string"),
    ("flight_distance", "int"),
    ("inflight_wifi_service", "int"),
    ("departure_arrival_time_convenient", "int"),
    ("ease_of_online_booking", "int"),
    ("gate_location", "int"),
    ("food_and_drink", "int"),
    ("online_boarding", "int"),
    ("seat_comfort", "int"),
    ("inflight_entertainment", "int"),
    ("on_board_service", "int"),
    ("leg_room_service", "int"),
    ("baggage_handling", "int"),
    ("checkin_service", "int"),
    ("inflight_service", "int"),
    ("cleanliness", "int"),
    ("departure_delay_minutes", "int"),
    ("arrival_delay_minutes", "double"),
    ("satisfaction", "string"),
    ("comment", "string"),
]

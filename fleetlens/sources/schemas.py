"""Declared schemas of the fleet's raw tables.

Reading with a declared schema keeps column types stable from run to run: a
string column never turns numeric, and a numeric column never turns into a
category because one file held a stray token.
"""

from __future__ import annotations

from pyspark.sql import types as T

CAR_COLUMNS = [
    ("car_id", T.StringType()),
    ("model", T.StringType()),
    ("car_type", T.StringType()),
    ("fuel_type", T.StringType()),
    ("car_rating", T.DoubleType()),
    ("year_to_start", T.LongType()),
    ("riders", T.LongType()),
    ("year_to_work", T.LongType()),
]
TARGET_COLUMNS = [("target_reg", T.DoubleType()), ("target_class", T.StringType())]

RIDE_COLUMNS = [
    ("user_id", T.StringType()),
    ("car_id", T.StringType()),
    ("ride_id", T.StringType()),
    ("ride_date", T.StringType()),
    ("rating", T.DoubleType()),
    ("ride_duration", T.LongType()),
    ("ride_cost", T.DoubleType()),
    ("speed_avg", T.DoubleType()),
    ("speed_max", T.DoubleType()),
    ("stop_times", T.LongType()),
    ("distance", T.DoubleType()),
    ("refueling", T.LongType()),
    ("user_ride_quality", T.DoubleType()),
    ("deviation_normal", T.DoubleType()),
    ("ingested_at", T.TimestampNTZType()),
]

REPAIR_COLUMNS = [
    ("car_id", T.StringType()),
    ("worker_id", T.LongType()),
    ("fix_date", T.StringType()),
    ("work_type", T.StringType()),
    ("destroy_degree", T.DoubleType()),
    ("work_duration", T.LongType()),
]

DRIVER_COLUMNS = [
    ("user_id", T.StringType()),
    ("age", T.LongType()),
    ("sex", T.StringType()),
    ("user_rating", T.DoubleType()),
    ("user_rides", T.LongType()),
    ("user_time_accident", T.LongType()),
    ("first_ride_date", T.StringType()),
]

PARAM_GRID_COLUMNS = [
    ("candidate_id", T.LongType()),
    ("iterations", T.LongType()),
    ("depth", T.LongType()),
    ("learning_rate", T.DoubleType()),
    ("l2_leaf_reg", T.DoubleType()),
    ("border_count", T.LongType()),
]


def _struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


SCHEMAS: dict[str, T.StructType] = {
    "car_train": _struct(CAR_COLUMNS + TARGET_COLUMNS),
    "car_test": _struct(CAR_COLUMNS),
    "model_test": _struct(CAR_COLUMNS + TARGET_COLUMNS),
    "rides_info": _struct(RIDE_COLUMNS),
    "fix_info": _struct(REPAIR_COLUMNS),
    "driver_info": _struct(DRIVER_COLUMNS),
    "param_grid": _struct(PARAM_GRID_COLUMNS),
}

CAR_TABLES = {"train": "car_train", "test": "car_test", "model_test": "model_test"}

RAW_TABLES = ["car_train", "car_test", "model_test", "rides_info", "fix_info", "driver_info", "param_grid"]

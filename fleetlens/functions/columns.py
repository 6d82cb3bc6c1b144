"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Car types as the fleet spells them ("standart" is the fleet's own spelling).
ELITE_TYPES = ["business", "premium"]
COMMON_TYPES = ["economy", "standart"]
CAR_TYPES = ["economy", "standart", "business", "premium"]


def col(name: str) -> Column:
    return F.col(f"`{name}`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that it is skipped like any missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def present(c: Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def clean_nans(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the double (and float) columns of ``df``."""
    targets = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and (targets is None or f.name in targets):
            out.append(nan_to_null(col(f.name)).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def segment_of(car_type: Column) -> Column:
    """'elite' or 'common' by exact car type; NULL for any other spelling."""
    return (
        F.when(car_type.isin(*ELITE_TYPES), F.lit("elite"))
        .when(car_type.isin(*COMMON_TYPES), F.lit("common"))
    )


def clean_car_type(car_type: Column) -> Column:
    """Trimmed, lower-cased car type when it is a known type, else NULL."""
    t = F.lower(F.trim(car_type, F.lit(" \t\n\r\f\u000b")))
    return F.when(t.isin(*CAR_TYPES), t)


def _day_first(text: Column) -> Column:
    """DD.MM.YYYY HH:MM as YYYY-MM-DD HH:MM."""
    part = lambda position, length: F.substring(text, position, length)
    return F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), part(11, 6))


# Ride times come in three layouts; anything else, or white space around the
# text, does not parse. Each layout is a pattern for the whole text and the way
# to write it in ISO order.
RIDE_DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", lambda text: text),
    (r"^\d{4}-\d{2}-\d{2}\z", lambda text: text),
    (r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}\z", _day_first),
]
REPAIR_DATE_LAYOUTS = [(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z", lambda text: text)]
# Ride times that carry a clock time (the date-only layout is left out).
TIMED_RIDE_DATE_LAYOUTS = [RIDE_DATE_LAYOUTS[0], RIDE_DATE_LAYOUTS[2]]


def parse_timestamp(text: Column, layouts=RIDE_DATE_LAYOUTS) -> Column:
    """Parse ``text`` into a timestamp without time zone, or NULL.

    One pattern match picks the layout; a single cast then reads the text and
    gives NULL for impossible dates and times (month 13, 30 February, 24:00).
    """
    iso = F.lit(None).cast("string")
    for pattern, in_iso_order in reversed(layouts):
        iso = F.when(text.rlike(pattern), in_iso_order(text)).otherwise(iso)
    return iso.try_cast("timestamp_ntz")


def parse_ride_date(text: Column) -> Column:
    return parse_timestamp(text, RIDE_DATE_LAYOUTS)


def parse_fix_date(text: Column) -> Column:
    return parse_timestamp(text, REPAIR_DATE_LAYOUTS)

"""Trip-level steps of the cleaning job: typed measures and derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import (
    address_borough,
    duration_seconds,
    is_weekend,
    week_of_month,
)
from fareline.operators.cleaning import abs_columns, drop_columns, impute
from fareline.sources.trips import DROPOFF, PICKUP, parse_times

# Fill values of the two imputed measures: a missing passenger count is one rider, a missing
# extra charge is none.  No other column is imputed.
PASSENGER_FILL = 1.0
EXTRA_FILL = 0.0

UNUSED_COLUMNS = ("congestion_surcharge",)


def clean_measures(distinct: DataFrame) -> DataFrame:
    """Absolute doubles, imputed passengers and extra, no surcharge, typed times.

    Runs after deduplication, so a charge and its sign-flipped twin both survive as identical
    rows.  Every step is a projection; Spark fuses them into one stage.
    """
    df = abs_columns(distinct)
    df = impute(df, {"passenger_count": PASSENGER_FILL, "extra": EXTRA_FILL})
    df = drop_columns(df, [c for c in UNUSED_COLUMNS if c in df.columns], must_exist=False)
    return parse_times(df)


def add_features(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF,
                 pu_location: str = "pu_location", do_location: str = "do_location") -> DataFrame:
    """Boroughs of both ends, weekend flag, week of month and duration in seconds.

    Expects parsed times (``timestamp_ntz``).
    """
    return df.withColumns({
        "drop_off_neighborhood": address_borough(do_location),
        "pick_up_neighborhood": address_borough(pu_location),
        "weekend": is_weekend(pickup),
        "week_number": week_of_month(pickup),
        "date_range": duration_seconds(pickup, dropoff),
    })


def with_times(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Parse just the two time columns (a no-op if they are already timestamps)."""
    return parse_times(df, [c for c in (pickup, dropoff) if c in df.columns])


def negative_durations(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Rows whose drop-off is strictly earlier than the pickup; missing times never qualify."""
    return with_times(df, pickup, dropoff).where(F.col(dropoff) < F.col(pickup))

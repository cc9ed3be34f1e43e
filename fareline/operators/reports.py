"""Report aggregates over deduplicated trips.

Every report takes the distinct trip rows (raw text or typed) and returns a small result table
with explicit key columns.  Each is one partial + final hash aggregate: map tasks reduce their
rows to one partial row per group before the shuffle, so a hot group (one zone holding a large
share of all trips) costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import (
    address_borough,
    duration_seconds,
    is_weekend,
    week_of_month,
)
from fareline.operators.joins import checked_broadcast
from fareline.operators.trips import PASSENGER_FILL
from fareline.sources.trips import DROPOFF, PICKUP, wallclock


def _time(df: DataFrame, name: str) -> Column:
    return wallclock(F.col(name), df.schema[name].dataType)


def abs_tip(tip: str = "tip_amount") -> Column:
    return F.abs(F.col(tip))


def imputed_passengers(col: str = "passenger_count") -> Column:
    """Absolute passenger count with a missing count read as one rider."""
    return F.coalesce(F.abs(F.col(col)), F.lit(PASSENGER_FILL))


def trip_count(trips: DataFrame) -> DataFrame:
    """Number of trips (one row)."""
    return trips.agg(F.count(F.lit(1)).alias("trips"))


def global_means(trips: DataFrame) -> DataFrame:
    """Mean passengers after imputation and mean absolute tip (missing tips skipped)."""
    return trips.agg(F.avg(imputed_passengers()).alias("mean_passengers"),
                     F.avg(abs_tip()).alias("mean_tip"))


def count_by(trips: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Trips per key combination; a missing key value is a group of its own."""
    return trips.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("trips"))


def mean_by(trips: DataFrame, keys: dict[str, Column], value: Column, name: str,
            with_count: bool = False) -> DataFrame:
    """Mean of ``value`` per key (NULL values skipped, NULL mean if the group has none)."""
    aggs = [F.count(F.lit(1)).alias("trips")] if with_count else []
    aggs.append(F.avg(value).alias(name))
    return trips.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(*aggs)


def order_by_key(result: DataFrame, *keys: str) -> DataFrame:
    """A small grouped result in ascending key order, missing keys last (code-point order for
    text).  Sorting is for presentation; the rows themselves do not change."""
    return result.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def top_groups(counts: DataFrame, count_col: str = "trips") -> DataFrame:
    """Every group whose count equals the largest count (all ties kept).

    The maximum is a one-row aggregate joined back on the count value, so no group is collected
    to one task.
    """
    top = counts.agg(F.max(count_col).alias("_top"))
    return (counts.join(F.broadcast(top), F.col(count_col) == F.col("_top"), "inner")
            .drop("_top"))


def top_dropoff_borough(trips: DataFrame, location: str = "do_location") -> DataFrame:
    return top_groups(count_by(trips, {"drop_off_borough": address_borough(location)}))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    return count_by(trips, {"passenger_count": imputed_passengers()})


def tip_rate(trips: DataFrame, keys: dict[str, Column], where: Column | None = None,
             keep_untipped: bool = False) -> DataFrame:
    """Percent of trips with a tip above zero, per key.

    With ``keep_untipped`` false, groups without any tipped trip are absent (the dashboard's
    behaviour); otherwise they appear with rate 0.  A missing tip is not a tip.
    """
    if where is not None:
        trips = trips.where(where)
    tipped = F.count_if(F.coalesce(abs_tip() > 0, F.lit(False)))
    out = trips.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("trips"), tipped.alias("tipped"))
    if not keep_untipped:
        out = out.where(F.col("tipped") > 0)
    return out.withColumn("tip_rate", F.lit(100.0) * F.col("tipped") / F.col("trips"))


def tip_rate_by_passengers(trips: DataFrame, max_passengers: float = 7.0) -> DataFrame:
    """Share of tipped trips per passenger count below ``max_passengers``."""
    p = imputed_passengers()
    return tip_rate(trips, {"passenger_count": p}, where=p < max_passengers).select(
        "passenger_count", "tip_rate")


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    return tip_rate(trips, {"payment_type": F.col("payment_type")}, keep_untipped=True)


def exclude_groups(result: DataFrame, key: str, excluded: Iterable[str]) -> DataFrame:
    """Remove the named groups after aggregation; a missing key is kept, absent names are ignored."""
    return result.where(F.col(key).isNull() | ~F.col(key).isin(list(excluded)))


def avg_tip_by_dropoff_borough(trips: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    out = mean_by(trips, {"drop_off_borough": address_borough("do_location")}, abs_tip(),
                  "avg_tip")
    excluded = list(exclude)
    return exclude_groups(out, "drop_off_borough", excluded) if excluded else out


def avg_tip_by_pickup_borough(trips: DataFrame) -> DataFrame:
    return mean_by(trips, {"pick_up_borough": address_borough("pu_location")}, abs_tip(),
                   "avg_tip", with_count=True)


def avg_tip_by_vendor(trips: DataFrame) -> DataFrame:
    return mean_by(trips, {"vendor": F.col("vendor")}, abs_tip(), "avg_tip", with_count=True)


def avg_tip_by_dropoff_day(trips: DataFrame, dropoff: str = DROPOFF) -> DataFrame:
    """Mean tip per day of month of the drop-off; months are not told apart."""
    t = _time(trips, dropoff)
    return mean_by(trips.where(t.isNotNull()), {"day": F.dayofmonth(t)}, abs_tip(), "avg_tip")


def avg_tip_by_day_and_borough(trips: DataFrame, dropoff: str = DROPOFF) -> DataFrame:
    t = _time(trips, dropoff)
    return mean_by(trips.where(t.isNotNull()),
                   {"day": F.dayofmonth(t), "drop_off_borough": address_borough("do_location")},
                   abs_tip(), "avg_tip", with_count=True)


def borough_flow_counts(trips: DataFrame) -> DataFrame:
    return count_by(trips, {"pick_up_borough": address_borough("pu_location"),
                            "drop_off_borough": address_borough("do_location")})


def trips_by_week_and_weekend(trips: DataFrame, pickup: str = PICKUP) -> DataFrame:
    t = _time(trips, pickup)
    return mean_by(trips, {"week_number": week_of_month(t), "weekend": is_weekend(t)},
                   abs_tip(), "avg_tip", with_count=True)


def duration(trips: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    return duration_seconds(_time(trips, pickup), _time(trips, dropoff))


def avg_duration_by_dropoff_borough(trips: DataFrame) -> DataFrame:
    d = duration(trips)
    return trips.groupBy(address_borough("do_location").alias("drop_off_borough")).agg(
        F.count(d).alias("trips"),
        F.count_if(d < 0).alias("negative_trips"),
        F.avg(d).alias("avg_duration"))


def trips_outside_month(trips: DataFrame, start: str = "2017-11-01 00:00:00",
                        end: str = "2017-12-01 00:00:00") -> DataFrame:
    """Trips starting before ``start``, ending at or after ``end``, or missing a time."""
    p, d = _time(trips, PICKUP), _time(trips, DROPOFF)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return trips.agg(
        F.count_if(F.coalesce(p < lo, F.lit(False))).alias("early_pickups"),
        F.count_if(F.coalesce(d >= hi, F.lit(False))).alias("late_dropoffs"),
        F.count_if(p.isNull() | d.isNull()).alias("missing_times"))


def approx_median_duration_by_week(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median duration per week of month (rank error at most 1/accuracy)."""
    d = duration(trips)
    return (trips.where(d.isNotNull())
            .groupBy(week_of_month(_time(trips, PICKUP)).alias("week_number"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx(d, 0.5, accuracy).alias("median_duration")))


def approx_tip_quantiles_by_borough(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th and 90th tip percentiles per drop-off borough."""
    tip = abs_tip()
    q = F.percentile_approx(tip, [0.5, 0.9], accuracy)
    return (trips.where(tip.isNotNull())
            .groupBy(address_borough("do_location").alias("drop_off_borough"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("drop_off_borough", "trips", F.col("_q")[0].alias("tip_p50"),
                    F.col("_q")[1].alias("tip_p90")))


# Dollar columns that a voided twin negates (distance and counts are not negated).
DOLLAR_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "ehail_fee", "congestion_surcharge")


def voided_twin_summary(trips: DataFrame, sign_column: str = "total_amount") -> DataFrame:
    """Voided rows (negative ``sign_column``) and how many of them void a trip in the data.

    A voided twin is a copy of a trip with every dollar column negated.  Rows are grouped by
    their values with dollar amounts taken as absolute values, so a trip and its twin fall in
    one group; a voided row is matched when its group also holds a non-negative row.  Only rows
    whose values hash like a voided row's are grouped, so most trips are never shuffled, and no
    rows are paired.
    """
    dollars = [c for c in DOLLAR_COLUMNS if c in trips.columns]
    keys = [F.abs(F.col(c)).alias(c) if c in dollars else F.col(f"`{c}`") for c in trips.columns]
    negative = F.coalesce(F.col(sign_column) < 0, F.lit(False))
    hashed = trips.withColumn("_values", F.xxhash64(*keys))
    voided = checked_broadcast(hashed.where(negative).select("_values").distinct())
    groups = hashed.join(voided, "_values", "left_semi").groupBy(*keys).agg(
        F.count_if(negative).alias("_voided"), F.count_if(~negative).alias("_kept"))
    return groups.agg(
        F.sum("_voided").cast("bigint").alias("voided_rows"),
        F.sum(F.when(F.col("_kept") > 0, F.col("_voided")).otherwise(0)).cast("bigint")
        .alias("matched_voided_rows"),
        F.sum(F.when(F.col("_voided") > 0, F.col("_kept")).otherwise(0)).cast("bigint")
        .alias("voided_trips"))


# Charges that make up a trip's total amount.
FARE_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "ehail_fee", "congestion_surcharge")


def fare_total_mismatches(trips: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per payment type: trips, trips whose total differs from the sum of its charges by more
    than ``tolerance`` dollars (missing charges count as zero), and trips with no total."""
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_COMPONENTS if c in trips.columns]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    gap = F.abs(F.col("total_amount") - total)
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(gap > tolerance).alias("mismatched_trips"),
        F.count_if(F.col("total_amount").isNull()).alias("missing_totals"))


def hourly_tip_profile(trips: DataFrame, pickup: str = PICKUP) -> DataFrame:
    """Trips, tipped share and mean tip per hour of day of the pickup (missing pickups left out)."""
    t = _time(trips, pickup)
    return (trips.where(t.isNotNull()).groupBy(F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.lit(100.0) * F.count_if(F.coalesce(abs_tip() > 0, F.lit(False)))
                  / F.count(F.lit(1))).alias("tip_rate"),
                 F.avg(abs_tip()).alias("avg_tip")))


# Upper bounds (miles, exclusive) of the distance bands; the last band is open-ended.
DISTANCE_BANDS = (1.0, 2.0, 5.0, 10.0)


def distance_band(distance: Column, bounds: tuple[float, ...] = DISTANCE_BANDS) -> Column:
    """Band label such as ``"1-2"`` or ``"10+"`` for an absolute distance; NULL and NaN give NULL."""
    d = F.abs(distance)
    edges = (0.0,) + tuple(bounds)
    band = F.lit(f"{edges[-1]:g}+")
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        band = F.when(d < hi, F.lit(f"{lo:g}-{hi:g}")).otherwise(band)
    return F.when(d.isNotNull() & ~F.isnan(d), band)


def trips_by_distance_band(trips: DataFrame) -> DataFrame:
    """Trips, percent tipped and mean tip per distance band."""
    return (trips.groupBy(distance_band(F.col("trip_distance")).alias("distance_band"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.lit(100.0) * F.count_if(F.coalesce(abs_tip() > 0, F.lit(False)))
                  / F.count(F.lit(1))).alias("tip_rate"),
                 F.avg(abs_tip()).alias("avg_tip")))


def store_and_forward_by_vendor(trips: DataFrame) -> DataFrame:
    """Per vendor value: trips and the percent whose record was held in the vehicle (flag
    exactly ``Y``), a sign of connectivity trouble and of records arriving late."""
    held = F.coalesce(F.col("store_and_fwd_flag") == "Y", F.lit(False))
    return trips.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(held).alias("held_trips"),
        (F.lit(100.0) * F.count_if(held) / F.count(F.lit(1))).alias("held_rate"))


def demand_profile(trips: DataFrame, pickup: str = "lpep_pickup_datetime", place: str = "pu_location") -> DataFrame:
    """``pickups`` of each place by weekday (1 Monday to 7 Sunday) and hour, and their mean over all
    dates of that weekday on which anything was picked up, whether at this place or not."""
    timed = trips.where(F.col(pickup).isNotNull() & F.col(place).isNotNull()).select(
        place, (F.weekday(pickup) + 1).alias("weekday"), F.hour(pickup).alias("hour"), F.to_date(pickup).alias("date"))
    # Seven rows at most.
    dates = timed.groupBy("weekday").agg(F.count_distinct("date").alias("dates"))
    return (timed.groupBy(place, "weekday", "hour").agg(F.count("*").alias("pickups"))
            .join(F.broadcast(dates), "weekday")
            .select(place, "weekday", "hour", "pickups", (F.col("pickups") / F.col("dates")).alias("avg_pickups")))


def under_way(trips: DataFrame, pickup: str = "lpep_pickup_datetime", dropoff: str = "lpep_dropoff_datetime") -> DataFrame:
    """How many trips are under way in each clock hour: ``hour_start``, ``peak_trips`` and when it was first
    reached (``peak_at``), and the hours that all trips together were under way (``busy_hours``).

    A trip counts from its pickup until just before its drop-off.  Trips become changes of the count, one
    row per second at most; the count at the start of each hour then lets every hour be worked out alone.
    """
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    changes = (trips.where(F.col(dropoff) > F.col(pickup))
               .select(F.explode(F.array(F.struct(F.col(pickup).alias("at"), F.lit(1).alias("change")),
                                         F.struct(F.col(dropoff).alias("at"), F.lit(-1).alias("change")))).alias("_c")).select("_c.*")
               .groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour_start", hour))
    # One row per hour from here on.
    net = changes.groupBy("hour_start").agg(F.sum("change").alias("net"))
    hours = net.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 hour)")).alias("hour_start"))
    before = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    begun = hours.join(net, "hour_start", "left").select(
        "hour_start", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("change")).withColumn("at", F.col("hour_start"))
    in_hour = Window.partitionBy("hour_start").orderBy("at")
    moments = (changes.unionByName(begun).groupBy("hour_start", "at").agg(F.sum("change").alias("change"))
               .withColumn("trips", F.sum("change").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("until", F.coalesce(F.lead("at").over(in_hour), F.col("hour_start") + F.expr("interval 1 hour"))))
    return moments.groupBy("hour_start").agg(
        F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at"),
        (F.sum(F.col("trips") * duration_seconds("at", "until")) / 3600).alias("busy_hours")).where("peak_trips > 0")


def private_groups(trips: DataFrame, least: int = 10) -> DataFrame:
    """Trips and mean fare of groups of ``least`` trips or more, each trip in the finest group that is
    large enough: ``detail`` 1 by both places and date, 2 by both boroughs and date, 3 by both boroughs.
    Other trips are withheld."""
    sums = [F.sum(c).alias(c) for c in ("trips", "fares", "fare")]
    groups = trips.groupBy(F.col("pu_location").alias("pick_up"), F.col("do_location").alias("drop_off"),
                           F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.count("*").alias("trips"), F.count("fare_amount").alias("fares"), F.sum("fare_amount").alias("fare"))
    released = []
    for detail in (1, 2, 3):
        if detail > 1:
            date = F.col("pickup_date") if detail == 2 else F.lit(None).cast("date").alias("pickup_date")
            groups = groups.where(F.col("trips") < least).select(
                address_borough("pick_up").alias("pick_up"), address_borough("drop_off").alias("drop_off"), date,
                "trips", "fares", "fare").groupBy("pick_up", "drop_off", "pickup_date").agg(*sums)
        released.append(groups.where(F.col("trips") >= least).select(
            F.lit(detail).alias("detail"), "pick_up", "drop_off", "pickup_date", "trips",
            F.try_divide("fare", "fares").alias("avg_fare")))
    return released[0].union(released[1]).union(released[2])

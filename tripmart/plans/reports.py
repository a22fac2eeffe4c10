"""Reports over the trip fact.

Each report takes the fact rows (with or without trip_id) and, where it needs
labels, a dimension. Group-bys run as partial + final hash aggregates, so a hot
zone or date is combined map-side before any shuffle. Windows run only over
already-aggregated tables (one row per date, month or zone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import day_name, is_holiday, is_weekend, time_period, year_month
from tripmart.functions.parsing import parse_amount
from tripmart.operators.graph import weighted_pagerank
from tripmart.operators.intervals import open_per_hour
from tripmart.operators.relational import join_small, sort_by_count
from tripmart.operators.sessions import event_gaps, sessionize


# Sums and means of measured doubles run on each value's shortest decimal form,
# so they are exact and do not depend on the order partitions are combined in;
# the result is rounded half-up once, at the end.
EXACT = "decimal(38,18)"


def r2(c: Column | str) -> Column:
    """Round half-up to 2 places."""
    return F.round(F.col(c) if isinstance(c, str) else c, 2)


def _exact(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(EXACT)


def mean2(c: Column | str) -> Column:
    """Exact mean rounded half-up to 2 places, as a double; NULLs ignored."""
    return F.round(F.avg(_exact(c)), 2).cast("double")


def sum2(c: Column | str) -> Column:
    """Exact sum rounded half-up to 2 places, as a double; NULLs ignored."""
    return F.round(F.sum(_exact(c)), 2).cast("double")


def _mean_of_sums(total: str, count: str) -> Column:
    """Mean over groups of already summed values, rounded like mean2; NULL when nothing was counted."""
    n = F.sum(count)
    return r2(F.when(n > 0, F.sum(total) / n)).cast("double")


def _n() -> Column:
    return F.count(F.lit(1))


def with_pickup_labels(trips: DataFrame, dim_location: DataFrame, dropoff: bool = False) -> DataFrame:
    """Add pickup_borough and pickup_zone (and the dropoff pair) from dim_location."""
    pu = dim_location.select(
        F.col("location_key").alias("__pk"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    out = join_small(trips, pu, F.col("pickup_location_key") == F.col("__pk"), "left").drop("__pk")
    if dropoff:
        do = dim_location.select(
            F.col("location_key").alias("__dk"),
            F.col("borough").alias("dropoff_borough"),
            F.col("zone").alias("dropoff_zone"),
        )
        out = join_small(out, do, F.col("dropoff_location_key") == F.col("__dk"), "left").drop("__dk")
    return out


# -- summaries of the original job ------------------------------------------------


def daily_trip_summary(trips: DataFrame, n: int = 30) -> DataFrame:
    """Trips and mean distance, amount and duration for the n latest pickup dates."""
    return (
        trips.groupBy(F.to_date("pickup_datetime").alias("trip_date"))
        .agg(
            _n().alias("trip_count"),
            mean2("trip_distance").alias("avg_distance"),
            mean2("total_amount").alias("avg_amount"),
            mean2("trip_duration_minutes").alias("avg_duration_minutes"),
        )
        .orderBy(F.col("trip_date").desc())
        .limit(n)
    )


def fact_quality_summary(fact: DataFrame) -> DataFrame:
    """One-row profile of the fact with exact distinct counts.

    Each distinct count is its own aggregate over one column (de-duplicated
    map-side), merged into one row without a join, instead of one aggregate
    that expands every row once per distinct count.
    """
    from tripmart.plans.quality import merge_rows

    base = fact.agg(
        _n().alias("total_trips"),
        F.min("pickup_datetime").alias("earliest_trip"),
        F.max("pickup_datetime").alias("latest_trip"),
        mean2("trip_distance").alias("avg_trip_distance"),
        mean2("total_amount").alias("avg_trip_amount"),
    )
    distincts = [
        fact.select(c).where(F.col(c).isNotNull()).distinct().agg(_n().alias(name))
        for c, name in [
            ("trip_id", "unique_trips"),
            ("pickup_time_key", "unique_pickup_times"),
            ("pickup_location_key", "unique_pickup_locations"),
            ("payment_type_key", "unique_payment_types"),
        ]
    ]
    return merge_rows(base, *distincts).select(
        "total_trips", "unique_trips", "unique_pickup_times", "unique_pickup_locations", "unique_payment_types",
        "earliest_trip", "latest_trip", "avg_trip_distance", "avg_trip_amount",
    )


def payment_summary(trips: DataFrame) -> DataFrame:
    """Trips and mean amount per payment type code, busiest first."""
    agg = trips.groupBy("payment_type_key").agg(
        _n().alias("trip_count"), mean2("total_amount").alias("avg_amount")
    )
    return sort_by_count(agg, "payment_type_key")


def vendor_summary(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per vendor code, busiest first."""
    agg = trips.groupBy("vendor_key").agg(
        _n().alias("trip_count"), mean2("trip_distance").alias("avg_distance")
    )
    return sort_by_count(agg, "vendor_key")


# -- demand patterns ----------------------------------------------------------------


def hourly_zone_demand(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        "pickup_location_key",
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.hour("pickup_datetime").alias("pickup_hour"),
    ).agg(
        _n().alias("trip_count"),
        mean2("fare_amount").alias("avg_fare"),
        mean2("trip_distance").alias("avg_distance"),
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Most trips under way at once and their average number, for every hour with a trip under way."""
    hours = open_per_hour(trips, "pickup_datetime", "dropoff_datetime")
    return hours.select("hour_start", F.col("peak").alias("peak_trips"), F.col("average").alias("avg_trips"))


def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        F.dayofweek("pickup_datetime").alias("dayofweek"),
        F.hour("pickup_datetime").alias("hour"),
    ).agg(
        F.first(day_name("pickup_datetime")).alias("dayname"),
        _n().alias("trip_count"),
        mean2("speed_mph").alias("avg_speed_mph"),
    )


def time_period_demand(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        time_period("pickup_datetime").alias("time_period"),
        is_weekend("pickup_datetime").alias("is_weekend"),
    ).agg(
        _n().alias("trip_count"),
        mean2("total_amount").alias("avg_total"),
        mean2("tip_percentage").alias("avg_tip_percentage"),
    )


def holiday_demand_comparison(trips: DataFrame) -> DataFrame:
    return (
        trips.groupBy(is_holiday("pickup_datetime").alias("is_holiday"))
        .agg(
            F.count_distinct(F.to_date("pickup_datetime")).alias("days"),
            _n().alias("trip_count"),
            mean2("total_amount").alias("avg_total"),
        )
        .select(
            "is_holiday", "days", "trip_count",
            r2(F.col("trip_count") / F.col("days")).alias("trips_per_day"), "avg_total",
        )
    )


def airport_trip_summary(trips: DataFrame, dim_rate_code: DataFrame) -> DataFrame:
    airport = dim_rate_code.where(F.col("is_airport_rate")).select(
        F.col("rate_code_id").alias("rate_code_key"), "rate_code_name"
    )
    return (
        join_small(trips, airport, "rate_code_key", "inner", max_bytes=None)
        .groupBy("rate_code_key", F.year("pickup_datetime").alias("pickup_year"))
        .agg(
            F.first("rate_code_name").alias("rate_code_name"),
            _n().alias("trip_count"),
            mean2("total_amount").alias("avg_total"),
            mean2("trip_distance").alias("avg_distance"),
            mean2("fare_amount").alias("avg_fare"),
        )
    )


def card_tip_distribution(trips: DataFrame, dim_location: DataFrame) -> DataFrame:
    card = with_pickup_labels(trips.where(F.col("payment_type_key") == 1), dim_location)
    return card.groupBy("pickup_borough").agg(
        _n().alias("trip_count"),
        mean2("tip_percentage").alias("avg_tip_percentage"),
        (F.count_if(F.col("tip_amount") == 0) / _n()).alias("zero_tip_share"),
    )


def monthly_revenue_by_vendor(trips: DataFrame) -> DataFrame:
    return trips.groupBy(year_month("pickup_datetime").alias("yearmonth"), "vendor_key").agg(
        _n().alias("trip_count"),
        sum2("fare_amount").alias("fare"),
        sum2("extra").alias("extras"),
        sum2("mta_tax").alias("mta_tax"),
        sum2(parse_amount("improvement_surcharge")).alias("surcharge"),
        sum2("tip_amount").alias("tips"),
        sum2("tolls_amount").alias("tolls"),
        sum2("total_amount").alias("total"),
    )


def zone_revenue_share_by_month(trips: DataFrame) -> DataFrame:
    """Each pickup zone's revenue, share of the month's revenue, and rank by revenue.

    Trips without a zone are one more row per month; it counts in the shares but
    has no rank. Windows run over one row per zone and month.
    """
    zones = trips.groupBy(year_month("pickup_datetime").alias("yearmonth"), "pickup_location_key").agg(
        _n().alias("trip_count"), F.sum(_exact("total_amount")).alias("__exact"), sum2("total_amount").alias("revenue")
    )
    month = Window.partitionBy("yearmonth")
    no_zone = F.col("pickup_location_key").isNull()
    rank = F.rank().over(Window.partitionBy("yearmonth", no_zone).orderBy(F.col("revenue").desc()))
    return zones.select(
        "yearmonth", "pickup_location_key", "trip_count", "revenue",
        (F.col("__exact").cast("double") / F.sum("__exact").over(month).cast("double")).alias("revenue_share"),
        F.when(~no_zone, rank).alias("revenue_rank"),
    )


def speed_by_hour_borough(trips: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Mean and 10th-percentile speed; the percentile is exact (value -> count
    maps merged across partitions, so memory follows distinct speeds, not rows)."""
    labelled = with_pickup_labels(trips, dim_location)
    return labelled.groupBy("pickup_borough", F.hour("pickup_datetime").alias("hour")).agg(
        _n().alias("trip_count"),
        mean2("speed_mph").alias("avg_speed_mph"),
        F.percentile("speed_mph", 0.1).alias("p10_speed_mph"),
    )


# Mileage bands: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BANDS = [
    ("0-1", 0, 1), ("1-2", 1, 2), ("2-3", 2, 3), ("3-5", 3, 5),
    ("5-10", 5, 10), ("10-20", 10, 20), ("20-100", 20, 100),
]


def trip_distance_histogram(trips: DataFrame) -> DataFrame:
    """Seven fixed bands, empty bands included. The band table is a 7-row literal
    joined to 7 aggregated rows."""
    order = None
    for i, (_, lo, hi) in enumerate(DISTANCE_BANDS, start=1):
        cond = (F.col("trip_distance") >= lo) & (F.col("trip_distance") < hi)
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    counted = (
        trips.groupBy(order.alias("band_order"))
        .agg(_n().alias("trip_count"), mean2("total_amount").alias("__avg"))
        .withColumn("share", F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy()))
    )
    spark = trips.sparkSession
    bands = spark.createDataFrame(
        [(label, i) for i, (label, _, _) in enumerate(DISTANCE_BANDS, start=1)],
        "band string, band_order int",
    )
    return bands.join(F.broadcast(counted), "band_order", "left").select(
        "band",
        "band_order",
        F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce("share", F.lit(0.0)).alias("share"),
        F.col("__avg").alias("avg_total"),
    )


def zone_daily_rank(trips: DataFrame, top: int = 5) -> DataFrame:
    """Per date, zones ranked by trips (ties share a rank); ranks up to `top`."""
    daily = (
        trips.where(F.col("pickup_location_key").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_location_key")
        .agg(_n().alias("trip_count"))
    )
    by_day = Window.partitionBy("pickup_date")
    ranked = daily.select(
        "pickup_date",
        "pickup_location_key",
        F.rank().over(by_day.orderBy(F.col("trip_count").desc())).alias("zone_rank"),
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(by_day)).alias("share_of_day"),
    )
    return ranked.where(F.col("zone_rank") <= top)


def fare_quantiles_by_borough(trips: DataFrame, dim_location: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of total_amount per pickup borough (rank error
    about 1/accuracy of the group size), exact trip counts."""
    labelled = with_pickup_labels(trips, dim_location)
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        labelled.groupBy("pickup_borough")
        .agg(_n().alias("trip_count"), q.alias("__q"))
        .select(
            "pickup_borough", "trip_count",
            F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
        )
    )


def approx_top_pickup_zones(trips: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Zones holding at least min_share of a month's keyed trips.

    Per-(month, zone) counts are a partial aggregate whose size is months times
    zones, whatever the trip volume, so the counts are exact at no extra cost.
    """
    monthly = (
        trips.where(F.col("pickup_location_key").isNotNull())
        .groupBy(year_month("pickup_datetime").alias("yearmonth"), "pickup_location_key")
        .agg(_n().alias("approx_trips"))
    )
    share = F.col("approx_trips") / F.sum("approx_trips").over(Window.partitionBy("yearmonth"))
    return (
        monthly.withColumn("approx_share", share)
        .where(F.col("approx_share") >= min_share)
    )


def daily_trend_with_moving_average(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips, the previous day's trips and a `days`-day moving average.

    Each date's count is sent to the dates whose trailing window holds it
    (offsets 0..days-1) and summed per target date: a bounded fan-out and a
    partial aggregate, with no window over the whole table. Missing days count 0.
    """
    daily = trips.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(_n().alias("trip_count"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__k"), "trip_date", "trip_count"
    ).select(
        F.date_add("trip_date", F.col("__k")).alias("trip_date"),
        F.col("trip_count").alias("__n"),
        (F.col("__k") == 1).alias("__is_prev"),
    )
    windows = spread.groupBy("trip_date").agg(
        F.sum("__n").alias("__week"),
        F.sum(F.when(F.col("__is_prev"), F.col("__n")).otherwise(0)).alias("prev_day_count"),
    )
    prev = F.col("prev_day_count")
    return (
        daily.join(windows, "trip_date", "left")
        .select(
            "trip_date",
            "trip_count",
            F.coalesce(prev, F.lit(0)).cast("bigint").alias("prev_day_count"),
            r2(F.col("__week") / F.lit(float(days))).alias("moving_avg_7"),
        )
        .withColumn(
            "change_pct",
            F.when(
                F.col("prev_day_count") != 0,
                r2((F.col("trip_count") - F.col("prev_day_count")) / F.col("prev_day_count") * 100),
            ),
        )
    )


def monthly_running_revenue(trips: DataFrame) -> DataFrame:
    monthly = trips.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.sum(_exact("total_amount")).alias("__rev"))
    by_year = Window.partitionBy("year")
    ytd = F.sum("__rev").over(by_year.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(
        "year",
        "month",
        r2("__rev").cast("double").alias("revenue"),
        r2(ytd).cast("double").alias("ytd_revenue"),
        (F.col("__rev").cast("double") / F.sum("__rev").over(by_year).cast("double")).alias("year_share"),
    )


def zone_pickup_gaps(trips: DataFrame, bucket_unit: str = "day") -> DataFrame:
    return event_gaps(trips, "pickup_location_key", "pickup_datetime", bucket_unit)


def zone_activity_sessions(trips: DataFrame, max_gap_minutes: float = 30.0, bucket_unit: str = "day") -> DataFrame:
    s = sessionize(
        trips.withColumn("__amount", _exact("total_amount")), "pickup_location_key", "pickup_datetime",
        max_gap_minutes, {"revenue": "__amount"}, bucket_unit,
    )
    return s.select(
        "pickup_location_key", "session_start", "session_end", "trip_count",
        r2("revenue").cast("double").alias("revenue"),
    )


def unserved_zones(trips: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Zones no valid trip starts or ends in. Trip keys are reduced to their
    distinct values (at most one per zone) before the anti join."""
    used = (
        trips.select(F.explode(F.array("pickup_location_key", "dropoff_location_key")).alias("location_key"))
        .where(F.col("location_key").isNotNull())
        .distinct()
    )
    return dim_location.join(used, "location_key", "left_anti").select(
        "location_id", "borough", "zone", "service_zone"
    )


# -- hierarchies and cubes ----------------------------------------------------------


def borough_zone_rollup(trips: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips and revenue per zone, per borough and in total.

    Trips are summed per zone key first, so only those sums are labelled and rolled up.
    """
    zones = trips.groupBy("pickup_location_key").agg(_n().alias("__n"), F.sum(_exact("total_amount")).alias("__rev"))
    labelled = with_pickup_labels(zones, dim_location)
    g = labelled.rollup(F.col("pickup_borough").alias("borough"), F.col("pickup_zone").alias("zone")).agg(
        F.grouping_id().alias("__gid"),
        F.coalesce(F.sum("__n"), F.lit(0)).alias("trip_count"),
        r2(F.sum("__rev")).cast("double").alias("revenue"),
    )
    level = F.when(F.col("__gid") == 0, "zone").when(F.col("__gid") == 1, "borough").otherwise("total")
    return g.select(level.alias("level"), "borough", "zone", "trip_count", "revenue")


def calendar_rollup(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per month, quarter and year and in total, rolled up from months."""
    months = trips.groupBy(
        F.year("pickup_datetime").alias("year"),
        F.quarter("pickup_datetime").alias("quarter"),
        F.month("pickup_datetime").alias("month"),
    ).agg(
        _n().alias("__n"),
        F.sum(_exact("total_amount")).alias("__rev"),
        F.sum(_exact("trip_distance")).alias("__miles"),
        F.count("trip_distance").alias("__measured"),
    )
    g = months.rollup("year", "quarter", "month").agg(
        F.grouping_id().alias("__gid"),
        F.coalesce(F.sum("__n"), F.lit(0)).alias("trip_count"),
        r2(F.sum("__rev")).cast("double").alias("revenue"),
        _mean_of_sums("__miles", "__measured").alias("avg_distance"),
    )
    level = (
        F.when(F.col("__gid") == 0, "month")
        .when(F.col("__gid") == 1, "quarter")
        .when(F.col("__gid") == 3, "year")
        .otherwise("total")
    )
    return g.select(level.alias("level"), "year", "quarter", "month", "trip_count", "revenue", "avg_distance")


def vendor_payment_cube(trips: DataFrame) -> DataFrame:
    """Trips, mean amount and tips for every combination of vendor and payment type, cubed from pairs."""
    pairs = trips.groupBy("vendor_key", "payment_type_key").agg(
        _n().alias("__n"),
        F.sum(_exact("total_amount")).alias("__amount"),
        F.count("total_amount").alias("__paid"),
        F.sum(_exact("tip_amount")).alias("__tips"),
    )
    g = pairs.cube("vendor_key", "payment_type_key").agg(
        F.grouping("vendor_key").alias("__gv"),
        F.grouping("payment_type_key").alias("__gp"),
        F.coalesce(F.sum("__n"), F.lit(0)).alias("trip_count"),
        _mean_of_sums("__amount", "__paid").alias("avg_amount"),
        r2(F.sum("__tips")).cast("double").alias("tip_total"),
    )
    return g.select(
        "vendor_key",
        "payment_type_key",
        (F.col("__gv") == 1).alias("vendor_rolled"),
        (F.col("__gp") == 1).alias("payment_rolled"),
        "trip_count",
        "avg_amount",
        "tip_total",
    )


def borough_flow_matrix(trips: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Trips per (pickup borough, dropoff borough) and the share of the origin's trips.

    Trips are first counted per (pickup key, dropoff key) pair, a table bounded by
    zones squared, and only those counts are labelled.
    """
    pairs = trips.groupBy("pickup_location_key", "dropoff_location_key").agg(_n().alias("__n"))
    labelled = with_pickup_labels(pairs, dim_location, dropoff=True)
    flows = labelled.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("__n").alias("trip_count"))
    return flows.withColumn(
        "share", F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    )


def zone_pair_top_flows(trips: DataFrame, top: int = 20) -> DataFrame:
    pairs = (
        trips.where(F.col("pickup_location_key").isNotNull() & F.col("dropoff_location_key").isNotNull())
        .groupBy("pickup_location_key", "dropoff_location_key")
        .agg(_n().alias("trip_count"), mean2("trip_duration_minutes").alias("avg_duration_minutes"))
    )
    order = [F.col("trip_count").desc(), F.col("pickup_location_key"), F.col("dropoff_location_key")]
    top_pairs = pairs.orderBy(*order).limit(top)
    return top_pairs.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
        "pickup_location_key", "dropoff_location_key", "trip_count", "avg_duration_minutes",
    )


def labeled_trips(fact: DataFrame, dim_location: DataFrame, code_dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact trip with labels from every dimension; the row count never changes.

    Dimension joins are left joins on unique keys (location ids and code ids are
    unique), broadcast under the size bound. Time labels are computed from the
    pickup instant, which is what the time dimension holds for it.
    """
    t = with_pickup_labels(fact, dim_location, dropoff=True)
    for dim_name, (key, id_col, label, alias) in {
        "dim_vendor": ("vendor_key", "vendor_id", "vendor_name", "vendor_name"),
        "dim_payment_type": ("payment_type_key", "payment_type_id", "payment_type_name", "payment_type_name"),
        "dim_rate_code": ("rate_code_key", "rate_code_id", "rate_code_name", "rate_code_name"),
        "dim_trip_type": ("trip_type_key", "trip_type_id", "trip_type_name", "trip_type_name"),
    }.items():
        d = code_dims[dim_name].select(F.col(id_col).alias(f"__{key}"), F.col(label).alias(alias))
        t = join_small(t, d, F.col(key) == F.col(f"__{key}"), "left", max_bytes=None).drop(f"__{key}")
    return t.select(
        "trip_id", "pickup_datetime", "dropoff_datetime", "total_amount",
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        "vendor_name", "payment_type_name", "rate_code_name", "trip_type_name",
        day_name("pickup_datetime").alias("pickup_dayname"),
        time_period("pickup_datetime").alias("pickup_time_period"),
        is_holiday("pickup_datetime").alias("pickup_is_holiday"),
    )


def zone_flow_centrality(trips: DataFrame) -> DataFrame:
    """Zones ranked by PageRank over the trip flow graph (restart 0.15)."""
    edges = (
        trips.where(F.col("pickup_location_key").isNotNull() & F.col("dropoff_location_key").isNotNull())
        .groupBy(F.col("pickup_location_key").alias("src"), F.col("dropoff_location_key").alias("dst"))
        .agg(_n().alias("weight"))
    )
    scores = weighted_pagerank(edges)
    return scores.select(
        F.col("node").alias("location_key"),
        "score",
        F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("node"))).alias("rank_no"),
    )

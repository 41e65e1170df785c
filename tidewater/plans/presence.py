"""Dwell time at base stations from enter/leave events.

``presence`` rows are (phone, ts packed yyyyMMddHHmmss, station, flag: 1 enter, any
other value leave).  An enter pairs with the next event of the same phone and
station when that event is a leave (leaves sort before enters at equal times), so
unpaired or repeated events never inflate a visit.

Events are hash-partitioned by phone once.  That partitioning satisfies the
pairing window (phone, station), the dwell aggregation and the per-phone ranking,
so top stations per phone costs a single shuffle; a hub station does not skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import packed_time
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.ranking import top_n_per_group
from tidewater.sources.files import parse_delimited
from tidewater.sources.tables import read_table

PRESENCE_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                                     ("phone", "ts", "station", "flag")])

TYPED_PRESENCE_SCHEMA = T.StructType([
    T.StructField("phone", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("station", T.StringType()), T.StructField("flag", T.IntegerType()),
    T.StructField("is_enter", T.BooleanType()),
])


def _presence(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "presence")


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def visit_pairs(presence: DataFrame) -> DataFrame:
    """One row per paired visit: phone, station, enter_ts, leave_ts (packed), seconds."""
    ev = (presence.filter(F.col("flag").isNotNull())
                  .select("phone", "station", "ts", (F.col("flag") == 1).alias("is_enter"))
                  .repartition("phone"))
    w = Window.partitionBy("phone", "station").orderBy("ts", "is_enter")
    nxt_enter = F.lead("is_enter").over(w)
    nxt_ts = F.lead("ts").over(w)
    paired = ev.select("phone", "station", "is_enter", F.col("ts").alias("enter_ts"),
                       nxt_enter.alias("_next_enter"), nxt_ts.alias("leave_ts"))
    paired = paired.filter(F.col("is_enter") & (F.col("_next_enter") == F.lit(False)))
    seconds = F.unix_seconds(packed_time("leave_ts")) - F.unix_seconds(packed_time("enter_ts"))
    return paired.select("phone", "station", "enter_ts", "leave_ts", seconds.alias("seconds"))


def dwell_totals(presence: DataFrame) -> DataFrame:
    """Paired visits and seconds per phone and station (0 when nothing pairs)."""
    ev = (presence.filter(F.col("flag").isNotNull())
                  .select("phone", "station", "ts", (F.col("flag") == 1).alias("is_enter"))
                  .repartition("phone"))
    w = Window.partitionBy("phone", "station").orderBy("ts", "is_enter")
    pair = F.col("is_enter") & (F.lead("is_enter").over(w) == F.lit(False))
    seconds = (F.unix_seconds(packed_time(F.lead("ts").over(w)))
               - F.unix_seconds(packed_time("ts")))
    marked = ev.select("phone", "station", pair.alias("_pair"), seconds.alias("_sec"))
    return marked.groupBy("phone", "station").agg(
        F.count_if("_pair").alias("visits"),
        F.coalesce(F.sum(F.when(F.col("_pair"), F.col("_sec"))), F.lit(0)).cast("long")
        .alias("seconds"))


def dwell_totals_packed(presence: DataFrame) -> DataFrame:
    """Packed leave times minus packed enter times per phone and station, as integers
    (not a duration: packed times do not subtract like seconds)."""
    signed = F.when(F.col("flag") == 1, -F.col("ts")).otherwise(F.col("ts"))
    return (presence.filter(F.col("flag").isNotNull()).groupBy("phone", "station")
            .agg(F.sum(signed).cast("long").alias("packed_total")))


def top_stations_per_user(presence: DataFrame, stations: DataFrame, n: int = 2) -> DataFrame:
    """Each phone's ``n`` longest-dwell known stations with the station coordinates."""
    known = broadcast_if_small(stations.select("station", "lng", "lat"))
    dwell = dwell_totals(presence).join(known, "station")
    ranked = top_n_per_group(dwell, ["phone"], [F.desc("seconds"), F.asc("station")], n)
    return ranked.select("phone", F.col("rank").cast("int").alias("rank"), "station",
                         "seconds", "lng", "lat")


def top_users_per_station(presence: DataFrame, stations: DataFrame, n: int = 2) -> DataFrame:
    """Each known station's ``n`` longest-staying phones, with its coordinates.

    The per-station limit is applied map-side before the shuffle by station, so a
    hub station sends at most ``n`` rows per task.
    """
    known = broadcast_if_small(stations.select("station", "lng", "lat"))
    dwell = dwell_totals(presence).join(known, "station")
    ranked = top_n_per_group(dwell, ["station"], [F.desc("seconds"), F.asc("phone")], n)
    return ranked.select("station", F.col("rank").cast("int").alias("rank"), "phone",
                         "seconds", "lng", "lat")


def daily_station_dwell(presence: DataFrame) -> DataFrame:
    """Visits, distinct phones and seconds per station and UTC day of the enter time."""
    pairs = visit_pairs(presence).withColumn("day", F.to_date(packed_time("enter_ts")))
    return pairs.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("phone").alias("phones"),
        F.sum("seconds").cast("long").alias("seconds"))


def station_hourly_occupancy(presence: DataFrame) -> DataFrame:
    """Distinct phones and visits present at each station in each UTC hour.

    A paired visit is present in every hour from its enter hour to the hour of its
    leave time (both included); each visit expands to the hours it spans.
    """
    pairs = visit_pairs(presence)
    start = F.date_trunc("hour", packed_time("enter_ts"))
    end = F.date_trunc("hour", packed_time("leave_ts"))
    hours = pairs.select("station", "phone", F.explode(
        F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.groupBy("station", "hour").agg(F.countDistinct("phone").alias("phones"),
                                                F.count(F.lit(1)).alias("visits"))


def station_flows(presence: DataFrame) -> DataFrame:
    """Moves between stations: per ordered pair, moves, phones and mean seconds on the way.

    A move joins two neighbouring visits of a phone, in order of entering, at different
    stations.  The way takes from leaving the first to entering the second, so it is
    negative where the visits overlap.
    """
    order = Window.partitionBy("phone").orderBy("enter_ts", "station")
    way = F.unix_seconds(packed_time(F.lead("enter_ts").over(order))) - F.unix_seconds(packed_time("leave_ts"))
    moves = visit_pairs(presence).select(
        "phone", F.col("station").alias("from_station"), F.lead("station").over(order).alias("to_station"), way.alias("way"))
    per_phone = (moves.where("from_station != to_station").groupBy("phone", "from_station", "to_station")
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("way").alias("way")))
    return per_phone.groupBy("from_station", "to_station").agg(
        F.sum("n").alias("moves"), F.count("phone").alias("phones"), (F.sum("way") / F.sum("n")).alias("mean_travel_seconds"))


def unknown_station_events(presence: DataFrame, stations: DataFrame) -> DataFrame:
    """Events and distinct phones per station value missing from the station table."""
    known = broadcast_if_small(stations.select("station"))
    return (presence.join(known, "station", "left_anti").groupBy("station")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("phone").alias("phones")))


def station_visitors(presence: DataFrame) -> DataFrame:
    """Per station, the ascending list of distinct phones seen there and its size.

    Pairs are made distinct first (a distributed shuffle on station and phone), so
    the per-station step only gathers each phone once.
    """
    pairs = presence.select("station", "phone").distinct()
    return pairs.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("phone")).alias("phones"))


# ------------------------------------------------------------------------ ingestion

def validate_presence(raw: DataFrame) -> DataFrame:
    """Typed presence rows plus ``_reason`` (null when the row passes).

    ``raw`` holds the source's text fields phone, ts, station, flag.
    """
    ts_text = F.col("ts").cast("string")
    event_time = packed_time(ts_text)
    flag = F.col("flag").cast("string").try_cast("int")
    reason = (F.when(~F.coalesce(F.col("phone").rlike(r"^[0-9]{11}\z"), F.lit(False)), "bad_phone")
               .when(event_time.isNull(), "bad_ts")
               .when(~F.coalesce(F.col("station").rlike(r"^[0-9A-Fa-f]{32}\z"), F.lit(False)),
                     "bad_station")
               .when(flag.isNull(), "bad_flag"))
    return raw.select("*", event_time.alias("_event_time"), flag.alias("_flag"),
                      reason.alias("_reason"))


def ingest_presence(raw: DataFrame, out_dir: str) -> dict:
    """Write passing rows typed to ``out_dir/events`` and failing rows unchanged with a
    reason to ``out_dir/quarantine``; a rerun replaces both."""
    checked = validate_presence(raw)
    good = checked.filter(F.col("_reason").isNull()).select(
        "phone", F.col("_event_time").alias("event_time"), "station",
        F.col("_flag").alias("flag"), (F.col("_flag") == 1).alias("is_enter"))
    bad = checked.filter(F.col("_reason").isNotNull()).select(
        *raw.columns, F.col("_reason").alias("reason"))
    good.write.mode("overwrite").parquet(f"{out_dir}/events")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {"events": f"{out_dir}/events", "quarantine": f"{out_dir}/quarantine"}


def read_presence_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated presence lines with the declared text schema (lenient: short
    lines give nulls and are quarantined by validation)."""
    return parse_delimited(spark.read.text(path), PRESENCE_TEXT_SCHEMA, ",", strict=False)


# ------------------------------------------------------------------------------ jobs

def dwell_totals_job(spark, root):
    return dwell_totals(_presence(spark, root))


def dwell_totals_packed_job(spark, root):
    return dwell_totals_packed(_presence(spark, root))


def top_stations_per_user_job(spark, root):
    return top_stations_per_user(_presence(spark, root), _stations(spark, root))


def top_users_per_station_job(spark, root):
    return top_users_per_station(_presence(spark, root), _stations(spark, root))


def daily_station_dwell_job(spark, root):
    return daily_station_dwell(_presence(spark, root))


def station_hourly_occupancy_job(spark, root):
    return station_hourly_occupancy(_presence(spark, root))


def station_flows_job(spark, root):
    return station_flows(_presence(spark, root))


def unknown_station_events_job(spark, root):
    return unknown_station_events(_presence(spark, root), _stations(spark, root))


def station_visitors_job(spark, root):
    return station_visitors(_presence(spark, root))


# ------------------------------------ expected results as DuckDB SQL (for tests)

_PAIRS_SQL = """
WITH ev AS (SELECT phone, station, ts, flag = 1 AS is_enter FROM presence
            WHERE flag IS NOT NULL),
o AS (SELECT *, lead(is_enter) OVER w AS nxt_enter, lead(ts) OVER w AS nxt_ts FROM ev
      WINDOW w AS (PARTITION BY phone, station ORDER BY ts, is_enter))
SELECT phone, station, ts AS enter_ts, nxt_ts AS leave_ts,
       CAST(epoch(strptime(CAST(nxt_ts AS VARCHAR), '%Y%m%d%H%M%S'))
          - epoch(strptime(CAST(ts AS VARCHAR), '%Y%m%d%H%M%S')) AS BIGINT) AS seconds
FROM o WHERE is_enter AND nxt_enter = false
"""

STATION_FLOWS_SQL = f"""
WITH v AS (SELECT phone, station AS a, leave_ts, lead(station) OVER w AS b, lead(enter_ts) OVER w AS next_ts
           FROM ({_PAIRS_SQL}) WINDOW w AS (PARTITION BY phone ORDER BY enter_ts, station))
SELECT a AS from_station, b AS to_station, count(*) AS moves, count(DISTINCT phone) AS phones,
       avg(epoch(strptime(CAST(next_ts AS VARCHAR), '%Y%m%d%H%M%S'))
         - epoch(strptime(CAST(leave_ts AS VARCHAR), '%Y%m%d%H%M%S'))) AS mean_travel_seconds
FROM v WHERE a <> b GROUP BY a, b
"""

PHONES_PRESENT_SQL = """
SELECT phone, station, strptime(CAST(ts AS VARCHAR), '%Y%m%d%H%M%S') AS since
FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY ts DESC, flag = 1 DESC, station DESC) AS r
      FROM presence WHERE flag IS NOT NULL)
WHERE r = 1 AND flag = 1
"""

DWELL_TOTALS_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
k AS (SELECT DISTINCT phone, station FROM presence WHERE flag IS NOT NULL)
SELECT k.phone, k.station, count(p.phone) AS visits, coalesce(sum(p.seconds), 0) AS seconds
FROM k LEFT JOIN p ON p.phone = k.phone AND p.station = k.station
GROUP BY k.phone, k.station
"""

DWELL_TOTALS_PACKED_SQL = """
SELECT phone, station, sum(CASE WHEN flag = 1 THEN -ts ELSE ts END) AS packed_total
FROM presence WHERE flag IS NOT NULL GROUP BY phone, station
"""

TOP_STATIONS_PER_USER_SQL = f"""
WITH d AS ({DWELL_TOTALS_SQL}),
j AS (SELECT d.*, s.lng, s.lat FROM d JOIN stations s ON s.station = d.station),
r AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY seconds DESC, station) AS rank
      FROM j)
SELECT phone, CAST(rank AS INTEGER) AS rank, station, seconds, lng, lat FROM r WHERE rank <= 2
"""

TOP_USERS_PER_STATION_SQL = f"""
WITH d AS ({DWELL_TOTALS_SQL}),
j AS (SELECT d.*, s.lng, s.lat FROM d JOIN stations s ON s.station = d.station),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY seconds DESC, phone) AS rank
      FROM j)
SELECT station, CAST(rank AS INTEGER) AS rank, phone, seconds, lng, lat FROM r WHERE rank <= 2
"""

DAILY_STATION_DWELL_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT station, CAST(strptime(CAST(enter_ts AS VARCHAR), '%Y%m%d%H%M%S') AS DATE) AS day,
       count(*) AS visits, count(DISTINCT phone) AS phones, sum(seconds) AS seconds
FROM p GROUP BY 1, 2
"""

UNKNOWN_STATION_EVENTS_SQL = """
SELECT station, count(*) AS events, count(DISTINCT phone) AS phones FROM presence
WHERE station NOT IN (SELECT station FROM stations) GROUP BY station
"""

STATION_VISITORS_SQL = """
SELECT station, count(DISTINCT phone) AS n, list(DISTINCT phone ORDER BY phone) AS phones
FROM presence GROUP BY station
"""

PRESENCE_INGEST_SQL = """
SELECT phone, strptime(CAST(ts AS VARCHAR), '%Y%m%d%H%M%S') AS event_time, station, flag,
       flag = 1 AS is_enter
FROM presence
WHERE regexp_full_match(phone, '[0-9]{11}') AND regexp_full_match(station, '[0-9A-Fa-f]{32}')
  AND flag IS NOT NULL AND regexp_full_match(CAST(ts AS VARCHAR), '[0-9]{14}')
  AND try_strptime(CAST(ts AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
"""

STATION_HOURLY_OCCUPANCY_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
h AS (SELECT station, phone,
             unnest(generate_series(
               date_trunc('hour', strptime(CAST(enter_ts AS VARCHAR), '%Y%m%d%H%M%S')),
               date_trunc('hour', strptime(CAST(leave_ts AS VARCHAR), '%Y%m%d%H%M%S')),
               INTERVAL 1 HOUR)) AS hour
      FROM p)
SELECT station, hour, count(DISTINCT phone) AS phones, count(*) AS visits FROM h GROUP BY 1, 2
"""

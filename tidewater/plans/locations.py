"""Queries over device location records (the ``location_fixes`` table).

"Fixes" are the deduplicated records: one row per ``fix_id`` from its
earliest snapshot. "Usable" fixes are those whose position passes the
checks of :func:`tidewater.functions.geo.position_problem`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.draws import uniform_draw
from tidewater.functions.geo import haversine_m
from tidewater.operators import density
from tidewater.operators import fixes as fx
from tidewater.operators import stays
from tidewater.operators.splits import keyed_sample as keyed_sample_rows
from tidewater.session import read_table, run_folder

FIXES_TABLE = "location_fixes"
TRACKS_TABLE = "track_fixes"

# Columns a deduplicated fix carries; the attributes all come from one row.
FIX_COLUMNS = ["fix_id", "snapshot", "copies", "device_id", "ts", "received_at",
               "latitude", "longitude", "accuracy_m", "provider"]
DEDUP_OUTPUT = ["fix_id", "snapshot", "copies", "device_id", "ts", "latitude", "longitude"]

# The circle filter: centre (47.3121, 8.5517), radius 0.05 degrees.
CIRCLE_CENTRE = (47.3121, 8.5517)
CIRCLE_RADIUS = 0.05
# Share of records with accuracy better than 20 metres, as a percentage.
ACCURACY_LIMIT_M = 20.0
PERCENT = 100.0
# A fix is late when it reached the backend more than an hour after it was taken.
LATE_AFTER_S = 3600
# Grid cells are 0.01 degrees on each side.
GRID_STEP = 0.01


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FIXES_TABLE)


def fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fix from its earliest snapshot, with the columns of FIX_COLUMNS."""
    return fx.dedup_fixes(records(spark, tables_dir), FIX_COLUMNS)


def usable_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.usable(fixes(spark, tables_dir))


def location_dedup(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Write the deduplicated fixes as a table and read it back."""
    dest = destination or run_folder(spark, "location-dedup")
    fixes(spark, tables_dir).select(*DEDUP_OUTPUT).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def invalid_fix_quarantine(spark: SparkSession, tables_dir: str,
                           side_table: str | None = None) -> DataFrame:
    """Fixes whose position cannot be used, with the first failing reason."""
    bad = (fx.with_problem(fixes(spark, tables_dir)).where(F.col("reason").isNotNull())
           .select("fix_id", "device_id", "reason"))
    dest = side_table or run_folder(spark, "fix-quarantine")
    bad.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def fixes_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes and usable fixes per device and UTC day of ``ts``."""
    f = fx.with_problem(fixes(spark, tables_dir))
    return f.groupBy("device_id", fx.utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_if(F.col("reason").isNull()).alias("usable"))


def device_latest_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's most recent usable fix (ties to the greatest fix_id)."""
    u = usable_fixes(spark, tables_dir)
    pick = F.max_by(F.struct("fix_id", "ts", "latitude", "longitude"), F.struct("ts", "fix_id"))
    return (u.groupBy("device_id").agg(pick.alias("f"))
            .select("device_id", "f.fix_id", "f.ts", "f.latitude", "f.longitude"))


def late_fix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: fixes, those over an hour late, their share and the largest delay."""
    f = fixes(spark, tables_dir)
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    agg = f.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_if(delay_us > F.lit(LATE_AFTER_S * 1_000_000)).alias("late"),
        F.max(delay_us).alias("max_us"))
    return agg.select("device_id", "fixes", "late",
                      (F.col("late") / F.col("fixes")).alias("late_share"),
                      (F.col("max_us") / F.lit(1e6)).alias("max_delay_s"))


def approx_distinct_devices_per_day(spark: SparkSession, tables_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC day, all records.

    The sketches merge map-side, so the shuffle carries one small sketch per
    day and partition, whatever the number of devices.
    """
    r = records(spark, tables_dir)
    return r.groupBy(fx.utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).alias("devices"))


def device_daily_distance(spark: SparkSession, tables_dir: str,
                          bucket_micros: int = fx.MICROS_PER_HOUR) -> DataFrame:
    """Great-circle distance per device and UTC day over consecutive usable fixes.

    A single device can hold a large share of all rows, so one window per
    device and day could land in one task. The day is cut into buckets
    (an hour by default): consecutive-fix distances inside a bucket come
    from a window partitioned by (device, day, bucket), and the hops between
    buckets from a second, much smaller window over each bucket's first and
    last fix. The sum of both is the exact day total.
    """
    u = usable_fixes(spark, tables_dir).select("device_id", "fix_id", "ts", "latitude", "longitude")
    u = (u.withColumn("day", fx.utc_day("ts"))
         .withColumn("bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_micros))))
    order = ["ts", "fix_id"]
    inner = Window.partitionBy("device_id", "day", "bucket").orderBy(*order)
    hop = haversine_m(F.lag("latitude").over(inner), F.lag("longitude").over(inner),
                      F.col("latitude"), F.col("longitude"))
    per_bucket = (u.withColumn("hop", hop)
                  .groupBy("device_id", "day", "bucket").agg(
                      F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum("hop"), F.lit(0.0)).alias("inside"),
                      F.min_by(F.struct("latitude", "longitude"), F.struct(*order)).alias("first"),
                      F.max_by(F.struct("latitude", "longitude"), F.struct(*order)).alias("last")))
    across = Window.partitionBy("device_id", "day").orderBy("bucket")
    link = haversine_m(F.lag("last.latitude").over(across), F.lag("last.longitude").over(across),
                       F.col("first.latitude"), F.col("first.longitude"))
    return (per_bucket.withColumn("link", F.coalesce(link, F.lit(0.0)))
            .groupBy("device_id", "day").agg(
                F.sum("n").alias("fixes"),
                (F.sum("inside") + F.sum("link")).alias("distance_m")))


def device_stay_points(spark: SparkSession, tables_dir: str, range_fixes: int = stays.RANGE_FIXES) -> DataFrame:
    """Places where devices stayed within 100 metres for at least 15 minutes.

    Regular backups and tracking backups are reduced to usable fixes on their
    own, then taken together.
    """
    tracks = read_table(spark, tables_dir, TRACKS_TABLE)
    both = [usable_fixes(spark, tables_dir), fx.usable(fx.dedup_fixes(tracks, tracks.columns))]
    regular, tracked = (f.select("device_id", "ts", "fix_id", F.lit(k).alias("origin"), "latitude", "longitude")
                        for k, f in enumerate(both))
    return stays.stay_points(regular.union(tracked), range_fixes)


def location_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable fixes and distinct devices per 0.01-degree grid cell."""
    u = usable_fixes(spark, tables_dir)
    return u.groupBy(
        F.floor(F.col("latitude") / F.lit(GRID_STEP)).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(GRID_STEP)).cast("bigint").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("fixes"), F.countDistinct("device_id").alias("devices"))


def private_density_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of usable fixes on a map in which every cell stands for at least five devices."""
    return density.private_cells(usable_fixes(spark, tables_dir))


def accuracy_quantiles_approx(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of accuracy per normalized provider."""
    f = fixes(spark, tables_dir).where(F.col("accuracy_m").isNotNull())
    q = f.groupBy(fx.normalized_provider("provider").alias("provider")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("accuracy_m", [0.5, 0.9], accuracy).alias("q"))
    return q.select("provider", "n", F.col("q")[0].cast("float").alias("p50"),
                    F.col("q")[1].cast("float").alias("p90"))


def uniform_draw_per_fix(spark: SparkSession, tables_dir: str, seed: str = "5043") -> DataFrame:
    """The keyed draw of every distinct fix_id."""
    ids = records(spark, tables_dir).select("fix_id").distinct()
    return ids.select("fix_id", uniform_draw(seed, F.col("fix_id")).alias("draw"))


def keyed_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                 seed: str = "sample") -> DataFrame:
    """A repeatable sample of records; all copies of a fix are kept or dropped together."""
    r = records(spark, tables_dir)
    return (keyed_sample_rows(r, F.col("fix_id"), fraction, seed)
            .select("fix_id", "device_id", "ts", "snapshot", "latitude", "longitude"))


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records strictly inside the circle around the centre point."""
    lat0, lon0 = CIRCLE_CENTRE
    r = records(spark, tables_dir)
    inside = (F.pow(F.col("latitude") - F.lit(lat0), 2)
              + F.pow(F.col("longitude") - F.lit(lon0), 2)) < F.lit(CIRCLE_RADIUS ** 2)
    return r.where(inside).select("fix_id", "device_id", "ts", "latitude", "longitude")


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows and distinct fixes."""
    r = records(spark, tables_dir)
    return r.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("fix_id").alias("fixes"))


def scaled_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of records with accuracy better than 20 metres."""
    r = records(spark, tables_dir)
    agg = r.agg(F.count_if(F.col("accuracy_m") < F.lit(ACCURACY_LIMIT_M)).alias("matching"),
                F.count(F.lit(1)).alias("total"))
    return agg.withColumn("value", F.try_divide(F.lit(PERCENT) * F.col("matching"),
                                                F.col("total").cast("double")))


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: rows, distinct fixes and devices, verbatim repeats, arrival span.

    Identical rows are first collapsed by grouping on every column (nulls
    compare equal there), so the per-snapshot aggregation sees one row per
    distinct record with its multiplicity.
    """
    r = records(spark, tables_dir)
    groups = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("c"))
    agg = groups.groupBy("snapshot").agg(
        F.sum("c").alias("rows"),
        F.countDistinct("fix_id").alias("fixes"),
        F.countDistinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return agg.select("snapshot", "rows", "fixes", "devices",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      "first_received", "last_received")


def provider_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes per normalized provider and their share of all fixes."""
    f = fixes(spark, tables_dir)
    per = f.groupBy(fx.normalized_provider("provider").alias("provider")).agg(
        F.count(F.lit(1)).alias("fixes"))
    # One row per provider: the total over this small table is one cheap window.
    total = F.sum("fixes").over(Window.partitionBy())
    return per.withColumn("share", F.col("fixes") / total)


# SQL stating what some of these queries return, over the same tables.
COUNT_ROWS_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT fix_id) AS fixes FROM location_fixes
"""

SCALED_PROPORTION_SQL = """
SELECT COUNT(*) FILTER (WHERE accuracy_m < 20) AS matching,
       COUNT(*) AS total,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE accuracy_m < 20) / COUNT(*) END AS value
FROM location_fixes
"""

FILTER_ROWS_SQL = """
SELECT fix_id, device_id, ts, latitude, longitude
FROM location_fixes
WHERE (latitude - 47.3121) * (latitude - 47.3121)
    + (longitude - 8.5517) * (longitude - 8.5517) < 0.05 * 0.05
"""

UNIFORM_DRAW_SQL = """
SELECT DISTINCT fix_id,
       ('0x' || substr(md5('5043:' || CAST(fix_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0
         AS draw
FROM location_fixes
"""

KEYED_SAMPLE_SQL = """
SELECT fix_id, device_id, ts, snapshot, latitude, longitude
FROM location_fixes
WHERE ('0x' || substr(md5('sample:' || CAST(fix_id AS VARCHAR)), 1, 8))::BIGINT
      / 4294967296.0 < 0.01
"""

# One row per fix from its numerically smallest snapshot, with its copies;
# ties are broken by the remaining columns, as the Spark plan does.
FIXES_SQL = """
WITH fixes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY fix_id) AS copies,
           ROW_NUMBER() OVER (PARTITION BY fix_id
                              ORDER BY TRY_CAST(snapshot AS DECIMAL(38, 0)) NULLS FIRST,
                                       snapshot, device_id NULLS FIRST, ts NULLS FIRST,
                                       received_at NULLS FIRST, latitude NULLS FIRST,
                                       longitude NULLS FIRST, accuracy_m NULLS FIRST,
                                       provider NULLS FIRST) AS rn
    FROM location_fixes)
  WHERE rn = 1),
checked AS (
  SELECT *, CASE
      WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
      WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'range'
      WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS reason
  FROM fixes)
"""

LOCATION_DEDUP_SQL = FIXES_SQL + """
SELECT fix_id, snapshot, copies, device_id, ts, latitude, longitude FROM fixes
"""

INVALID_FIX_QUARANTINE_SQL = FIXES_SQL + """
SELECT fix_id, device_id, reason FROM checked WHERE reason IS NOT NULL
"""

FIXES_PER_DEVICE_DAY_SQL = FIXES_SQL + """
SELECT device_id, CAST(timezone('UTC', ts) AS DATE) AS day, COUNT(*) AS fixes,
       COUNT(*) FILTER (WHERE reason IS NULL) AS usable
FROM checked GROUP BY ALL
"""

DEVICE_LATEST_FIX_SQL = FIXES_SQL + """
SELECT device_id, fix_id, ts, latitude, longitude FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY ts DESC, fix_id DESC) AS k
  FROM checked WHERE reason IS NULL)
WHERE k = 1
"""

LATE_FIX_REPORT_SQL = FIXES_SQL + """
SELECT device_id, COUNT(*) AS fixes,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) / COUNT(*)
         AS late_share,
       MAX(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM fixes GROUP BY device_id
"""

LOCATION_GRID_DENSITY_SQL = FIXES_SQL + """
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       COUNT(*) AS fixes, COUNT(DISTINCT device_id) AS devices
FROM checked WHERE reason IS NULL GROUP BY ALL
"""

PROVIDER_MIX_SQL = FIXES_SQL + """
SELECT provider, COUNT(*) AS fixes, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM (
  SELECT CASE WHEN p IS NULL OR p = '' THEN 'unknown' ELSE p END AS provider FROM (
    SELECT lower(regexp_replace(provider, '^\\s+|\\s+$', '', 'g')) AS p FROM fixes))
GROUP BY provider
"""

SNAPSHOT_SUMMARY_SQL = """
WITH distinct_rows AS (
  SELECT snapshot, COUNT(*) AS d FROM (SELECT DISTINCT * FROM location_fixes) GROUP BY snapshot)
SELECT s.snapshot, COUNT(*) AS rows, COUNT(DISTINCT fix_id) AS fixes,
       COUNT(DISTINCT device_id) AS devices, COUNT(*) - ANY_VALUE(d.d) AS repeated_rows,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM location_fixes s JOIN distinct_rows d ON s.snapshot = d.snapshot
GROUP BY s.snapshot
"""

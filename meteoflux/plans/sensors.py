"""Checks of sensors and typed entries: unusual and stuck readings, misspelled places, and what
daily averages looked like on past days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.functions.payloads import ltz_to_utc_ntz
from meteoflux.functions.text import city_normal_form
from meteoflux.operators.joins import join_small
from meteoflux.operators.messages import judged_positions
from meteoflux.operators.metrics import mean_six_places
from meteoflux.sources.tables import read_table

# A reading is unusual beyond this many standard deviations from at least this many others.
UNUSUAL_SPREADS, LEAST_PEERS = 4, 10
MOST_EDITS = 2


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from what their city usually has at that hour of the day.

    The sums of a city and hour are taken once; what the others have is those sums less the reading
    itself. Returns the reading, the mean of the others (`expected`) and their standard deviation.
    """
    log = read_table(spark, folder, "reading_log").withColumn("hour", F.hour("timestamp"))
    cents = (F.col("temperature") * 100).cast("long")
    sums = log.groupBy("city", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents).alias("total"),
        F.sum((cents * cents).cast("decimal(38,0)")).alias("squares"))
    both = join_small(log, sums, ["city", "hour"]).withColumns({
        "peers": F.col("n") - 1, "rest": F.col("total") - cents,
        "rest_squares": F.col("squares") - cents * cents}).where(F.col("peers") >= LEAST_PEERS)
    # Whole numbers keep the difference exact: peers * squares - total^2 is never below 0.
    varied = F.col("rest_squares") * F.col("peers") - F.col("rest").cast("decimal(19,0)") * F.col("rest")
    spread = F.sqrt(varied.cast("double") / F.col("peers") / (F.col("peers") - 1)) / 100
    away = F.abs(F.col("rest") - cents * F.col("peers")) / F.col("peers") / 100
    judged = both.withColumns({"spread": spread, "away": away,
                               "temperature_sum": (F.col("rest") / F.lit(100)).cast("decimal(38,2)")})
    return judged.where(F.col("away") > F.col("spread") * UNUSUAL_SPREADS).select(
        "id", "city", "temperature", "timestamp",
        mean_six_places("temperature_sum", "peers").alias("expected"), "spread")


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The longest run of equal temperatures of each city; copies of a reading count once.

    Runs are found inside days first, so a city with many readings uses many tasks. Of each day only
    the first, the last and the longest run matter for the whole, and these are joined across days.
    """
    log = read_table(spark, folder, "reading_log").groupBy("city", "temperature", "timestamp") \
        .agg(F.min("id").alias("id")).withColumn("day", F.to_date("timestamp"))
    order = ["timestamp", "id"]
    in_day = Window.partitionBy("city", "day").orderBy(*order)
    changed = F.coalesce((F.col("temperature") != F.lag("temperature").over(in_day)).cast("int"), F.lit(0))
    runs = run_lengths(log.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_day))
                       .withColumns({"first": F.struct(*order), "last": F.struct(*order),
                                     "readings": F.lit(1).cast("long")}), ["city", "day", "run"])
    in_city_day = Window.partitionBy("city", "day")
    runs = runs.withColumn("last_run", F.max("run").over(in_city_day))
    at_edge = F.col("run").isin(0) | (F.col("run") == F.col("last_run"))
    inner = longest(runs.where(~at_edge))
    # A day's last run never continues its first: another run lies between, or the value differs.
    in_city = Window.partitionBy("city").orderBy("day", "run")
    new = (F.col("run") > 0) | (F.col("temperature") != F.lag("temperature").over(in_city))
    edges = runs.where(at_edge).withColumn("changed", F.coalesce(new.cast("int"), F.lit(0))) \
        .withColumn("run", F.sum("changed").over(in_city))
    found = longest(run_lengths(edges, ["city", "run"]).unionByName(inner, allowMissingColumns=True))
    return found.select("city", "temperature", "readings", F.col("first.timestamp").alias("started"),
                        F.col("last.timestamp").alias("ended"))


def run_lengths(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.first("temperature").alias("temperature"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.sum("readings").alias("readings"))


def longest(runs: DataFrame) -> DataFrame:
    """The run with the most readings of each city, the earliest of equally long ones."""
    run = F.struct("temperature", "readings", "first", "last")
    order = F.struct(-F.col("readings"), "first")
    return runs.groupBy("city").agg(F.min_by(run, order).alias("run")).select("city", "run.*")


def deletions(text: Column, edits: int) -> Column:
    """The text and what up to `edits` removed signs leave of it."""
    found = F.array(text)
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(
                F.substr(t, F.lit(1), i), F.substr(t, i + 2)))))))
    return found


def misspelled_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Typed city names that are one or two edits from a known place, with each such place.

    Two names that are at most two edits apart become equal by removing up to two signs from each.
    So names meet in an index of such remains, and only those that met are compared.
    """
    places = read_table(spark, folder, "reading_log").select("city").distinct() \
        .select(city_normal_form(F.col("city")).alias("known_place")).distinct()
    typed = read_table(spark, folder, "manual_readings").groupBy("city").agg(F.count(F.lit(1)).alias("n")) \
        .where("city IS NOT NULL").groupBy(city_normal_form(F.col("city")).alias("typed_form")) \
        .agg(F.sum("n").alias("entries"))
    unknown = typed.join(places, F.col("typed_form") == F.col("known_place"), "left_anti")
    # Longer names than the longest place and the edits allow match none.
    longest_place = places.agg(F.max(F.length("known_place"))).first()[0] or 0
    unknown = unknown.where(F.length("typed_form") <= longest_place + MOST_EDITS)
    met = unknown.withColumn("remains", F.explode(deletions(F.col("typed_form"), MOST_EDITS))).join(
        places.withColumn("remains", F.explode(deletions(F.col("known_place"), MOST_EDITS))), "remains") \
        .select("typed_form", "known_place", "entries").distinct()
    return met.withColumn("distance", F.levenshtein("typed_form", "known_place")) \
        .where(F.col("distance") <= MOST_EDITS).select("typed_form", "known_place", "distance", "entries")


def city_averages_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's average of a day as it was known at the end of every day on which it changed."""
    accepted = judged_positions(read_table(spark, folder, "weather_messages"),
                                ["city", "stored", "event_time", "broker_time", "accepted"])
    arrived = accepted.where("accepted").groupBy(
        "city", F.to_date("event_time").alias("day"),
        F.to_date(ltz_to_utc_ntz(F.col("broker_time"))).alias("known_on")).agg(
            F.sum(F.col("stored").cast("decimal(38,2)")).alias("temperature_sum"),
            F.count(F.lit(1)).alias("readings"))
    so_far = Window.partitionBy("city", "day").orderBy("known_on")
    totals = arrived.withColumns({
        "temperature_sum": F.sum("temperature_sum").over(so_far).cast("decimal(38,2)"),
        "readings": F.sum("readings").over(so_far)})
    return totals.select("city", "day", "known_on", mean_six_places().alias("avg_temperature"), "readings")


# The same results in SQL, for comparison on another engine.

FAR_FROM_OTHERS_AT_THAT_HOUR_SQL = """
WITH r AS (SELECT *, hour(timestamp) AS hour, CAST(temperature * 100 AS HUGEINT) AS c FROM reading_log),
s AS (SELECT city, hour, count(*) AS n, sum(c) AS t, sum(c * c) AS q FROM r GROUP BY ALL),
p AS (SELECT r.*, n - 1 AS k, t - c AS rest, q - c * c AS sq FROM r JOIN s USING (city, hour) WHERE n > 10),
m AS (SELECT *, sqrt(CAST(k * sq - rest * rest AS DOUBLE) / k / (k - 1)) / 100 AS spread FROM p)
SELECT id, city, temperature, timestamp,
       CAST(sign(rest) * ((abs(rest) * 20000 + k) // (2 * k)) / 1000000 AS DECIMAL(9, 6)) AS expected, spread
FROM m WHERE abs(rest - c * k) / k / 100 > 4 * spread
"""

LONGEST_EQUAL_RUNS_SQL = """
WITH r AS (SELECT city, temperature, timestamp, min(id) AS id FROM reading_log GROUP BY ALL),
c AS (SELECT *, temperature IS DISTINCT FROM lag(temperature) OVER w AS new FROM r
      WINDOW w AS (PARTITION BY city ORDER BY timestamp, id)),
g AS (SELECT *, sum(new::INT) OVER (PARTITION BY city ORDER BY timestamp, id) AS run FROM c),
n AS (SELECT city, run, any_value(temperature) AS temperature, count(*) AS readings,
             min(timestamp) AS started, max(timestamp) AS ended FROM g GROUP BY city, run)
SELECT city, temperature, readings, started, ended FROM n
QUALIFY row_number() OVER (PARTITION BY city ORDER BY readings DESC, run) = 1
"""

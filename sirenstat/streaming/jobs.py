"""Structured Streaming jobs over the raw incident, call and traffic tables.

Every job reads its table as a stream in file order, keeps its progress and
state in a checkpoint inside the shared output folder, and can be stopped
and restarted at any batch boundary without losing or double-counting rows.
Aggregations run in update mode with no watermark, so late rows are always
honoured; their sinks keep the latest state per key. Each job function
processes everything available, then returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenstat import profiles
from sirenstat.functions import is_critical_alarm, parse_wallclock, strip_code_prefix
from sirenstat.operators.sessions import gap_sessions
from sirenstat.operators.quantiles import percentile_disc
from sirenstat.plans.incidents import NY_TYPED_COLUMNS, with_times
from sirenstat.plans.quality import checked_rows
from sirenstat.plans.sf_reports import LATE_LOAD_S, with_load_lag
from sirenstat.plans.traffic import COUNT_IDENTITY
from sirenstat.profiles import NEW_YORK, SAN_FRANCISCO
from sirenstat.streaming.sinks import (
    BatchFolderSink,
    KeyedUpdateSink,
    job_folder,
    read_folder,
    run_until_caught_up,
    stream_raw,
)


def _keyed_job(spark, job, root, stream: DataFrame, keys, source_dir=None) -> DataFrame:
    folder = job_folder(spark, job, root, source_dir, stream.schema.json())
    sink = KeyedUpdateSink(f"{folder}/result", keys, stream.schema)
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(sink.write), f"{folder}/checkpoint")
    return sink.read(spark)


def _append_job(spark, job, root, stream: DataFrame, source_dir=None) -> DataFrame:
    folder = job_folder(spark, job, root, source_dir, stream.schema.json())
    path = f"{folder}/result"
    run_until_caught_up(stream.writeStream.outputMode("append").format("parquet").option("path", path),
                        f"{folder}/checkpoint")
    return read_folder(spark, path, stream.schema)


def _ny_times(s: DataFrame) -> DataFrame:
    return with_times(s, NEW_YORK)


def _sf_times(s: DataFrame) -> DataFrame:
    return with_times(s, SAN_FRANCISCO)


def ny_borough_year_stream_restart(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                   source_dir: str | None = None) -> DataFrame:
    """Incidents and mean response per raw borough text and alarm year."""
    s = _ny_times(stream_raw(spark, root, "ny_fire_incidents", max_files_per_trigger, source_dir))
    agg = s.filter(F.col("alarm_ts").isNotNull()).groupBy("borough_desc", "year").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("response_s").alias("responses"),
        F.sum("response_s").alias("total_response_s"),
    )
    out = _keyed_job(spark, "ny_borough_year", root, agg, ["borough_desc", "year"], source_dir)
    return out.select("borough_desc", "year", "incidents", "responses",
                      (F.col("total_response_s") / F.col("responses")).alias("mean_response_s"))


def stream_ny_borough_running_stats(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                    source_dir: str | None = None) -> DataFrame:
    """Running count, mean, min and max response and latest alarm per borough."""
    s = _ny_times(stream_raw(spark, root, "ny_fire_incidents", max_files_per_trigger, source_dir))
    s = s.filter(F.col("borough_desc").isin(*profiles.NY_BOROUGH_LABELS) & F.col("response_s").isNotNull())
    agg = s.groupBy(strip_code_prefix("borough_desc").alias("borough")).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("response_s").alias("total_response_s"),
        F.min("response_s").alias("min_response_s"), F.max("response_s").alias("max_response_s"),
        F.max("alarm_ts").alias("last_alarm_ts"),
    )
    out = _keyed_job(spark, "ny_borough_running", root, agg, ["borough"], source_dir)
    return out.select("borough", "incidents", (F.col("total_response_s") / F.col("incidents")).alias("mean_response_s"),
                      "min_response_s", "max_response_s", "last_alarm_ts")


def stream_sf_zip_hourly_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                source_dir: str | None = None) -> DataFrame:
    """Hourly event-time windows of incidents and mean response per ZIP."""
    s = _sf_times(stream_raw(spark, root, "sf_fire_calls", max_files_per_trigger, source_dir))
    agg = s.filter(F.col("alarm_ts").isNotNull()).groupBy(
        F.col("zipcode").alias("zip_code"), F.window("alarm_ts", "1 hour").alias("w")
    ).agg(F.count(F.lit(1)).alias("incidents"), F.count("response_s").alias("responses"),
          F.sum("response_s").alias("total_response_s"))
    agg = agg.select("zip_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "incidents", "responses", "total_response_s")
    out = _keyed_job(spark, "sf_zip_hourly", root, agg, ["zip_code", "window_start"], source_dir)
    return out.select("zip_code", "window_start", "window_end", "incidents", "responses",
                      (F.col("total_response_s") / F.col("responses")).alias("mean_response_s"))


FIRST_DELIVERY_COLUMNS = ["id", "incident_number", "alarm_dttm", "arrival_dttm", "close_dttm", "zipcode",
                          "data_loaded_at"]


def stream_sf_first_delivery(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                             source_dir: str | None = None) -> DataFrame:
    """Each call record id once, as its earliest-loaded delivery.

    State per id is the earliest row seen, with the time of its batch, and the
    time of the latest batch that touched the id. A batch appends an id's row
    only if it is new or loaded before the one known so far; later deliveries
    and repeats append nothing, even after a restart. Readers take the
    earliest row per id."""
    s = stream_raw(spark, root, "sf_fire_calls", max_files_per_trigger, source_dir)
    s = s.select(*FIRST_DELIVERY_COLUMNS).withColumn("__seen", F.current_timestamp())
    others = ["data_loaded_at", *[c for c in FIRST_DELIVERY_COLUMNS if c not in ("id", "data_loaded_at")]]
    agg = s.groupBy("id").agg(F.min(F.struct(*others, "__seen")).alias("first"), F.max("__seen").alias("last_seen"))
    folder = job_folder(spark, "sf_first_delivery", root, source_dir, agg.schema.json())

    def emit_earlier(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("first.__seen") == F.col("last_seen")).select("id", *[F.col(f"first.{c}").alias(c) for c in others])

    sink = BatchFolderSink(f"{folder}/result", s.drop("__seen").schema, emit_earlier)
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(sink.write), f"{folder}/checkpoint")
    earliest = sink.read(spark).groupBy("id").agg(F.min(F.struct(*others)).alias("first"))
    return earliest.select("id", "first.*").select(*FIRST_DELIVERY_COLUMNS)


def stream_traffic_hourly_volume(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                 source_dir: str | None = None) -> DataFrame:
    """Hourly volume per segment and direction, each count taken once."""
    s = stream_raw(spark, root, "ny_traffic_counts", max_files_per_trigger, source_dir)
    s = s.select(*COUNT_IDENTITY, "vol").dropDuplicates(COUNT_IDENTITY).filter(F.col("vol").isNotNull())
    hour = F.expr("try_make_timestamp_ntz(yr, m, d, hh, 0, 0)")
    agg = s.groupBy("segment_id", "direction", hour.alias("hour_start")).agg(
        F.sum("vol").alias("volume"), F.count(F.lit(1)).alias("intervals")
    )
    return _keyed_job(spark, "traffic_hourly", root, agg, ["segment_id", "direction", "hour_start"], source_dir)


def stream_sf_late_load_alerts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                               source_dir: str | None = None) -> DataFrame:
    """An alert row for each call row loaded more than 30 days after its alarm."""
    s = stream_raw(spark, root, "sf_fire_calls", max_files_per_trigger, source_dir)
    s = s.withColumn("alarm_ts", parse_wallclock("alarm_dttm", profiles.SF_TIME_PATTERN))
    alerts = with_load_lag(s.filter(F.col("alarm_ts").isNotNull())).filter(F.col("lag_s") > LATE_LOAD_S)
    return _append_job(spark, "sf_late_load_alerts", root,
                       alerts.select("id", "alarm_dttm", "data_loaded_at", "lag_s"), source_dir)


def stream_ny_critical_alarm_feed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                  source_dir: str | None = None) -> DataFrame:
    """Incidents with a critical alarm label, emitted as they arrive."""
    s = _ny_times(stream_raw(spark, root, "ny_fire_incidents", max_files_per_trigger, source_dir))
    feed = s.filter(is_critical_alarm("highest_level_desc")).select(
        "im_incident_key", "highest_level_desc", "alarm_ts", "borough_desc", "zip_code", "response_s"
    )
    return _append_job(spark, "ny_critical_feed", root, feed, source_dir)


def stream_ny_response_breaches(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                source_dir: str | None = None, limit_s: int = 600) -> DataFrame:
    """Incidents and responses over ten minutes per borough and alarm day."""
    s = _ny_times(stream_raw(spark, root, "ny_fire_incidents", max_files_per_trigger, source_dir))
    s = s.filter(F.col("borough_desc").isin(*profiles.NY_BOROUGH_LABELS) & F.col("response_s").isNotNull())
    agg = s.groupBy(strip_code_prefix("borough_desc").alias("borough"), F.to_date("alarm_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("response_s") > limit_s).alias("breaches")
    )
    out = _keyed_job(spark, "ny_response_breaches", root, agg, ["borough", "day"], source_dir)
    return out.withColumn("breach_share", F.col("breaches") / F.col("incidents"))


def stream_ny_zip_daily_percentiles(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                    source_dir: str | None = None) -> DataFrame:
    """Exact daily median and 90th percentile response per ZIP; the state per
    ZIP-day is a value -> count map, updated as rows arrive."""
    s = _ny_times(stream_raw(spark, root, "ny_fire_incidents", max_files_per_trigger, source_dir))
    s = s.filter(F.col("zip_code").isNotNull() & F.col("response_s").isNotNull())
    agg = s.groupBy("zip_code", F.to_date("alarm_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        percentile_disc("response_s", 0.5).cast("bigint").alias("p50_s"),
        percentile_disc("response_s", 0.9).cast("bigint").alias("p90_s"),
    )
    return _keyed_job(spark, "ny_zip_daily_percentiles", root, agg, ["zip_code", "day"], source_dir)


def stream_ny_validated_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                               source_dir: str | None = None) -> DataFrame:
    """Route each incoming New York row to the typed table or, if it fails a
    validation rule, to the quarantine table (once, with all its failed rules);
    returns the typed table, see :func:`validated_ingest`."""
    routed = validated_ingest(spark, root, max_files_per_trigger, source_dir)
    return routed.filter(F.col("status") == "clean").select(*NY_TYPED_COLUMNS)


def validated_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                     source_dir: str | None = None) -> DataFrame:
    """Every New York row of the stream once, with ``status`` 'clean' or
    'quarantine' and its ``failures``. Each micro-batch is validated in one
    pass and written once, partitioned by status."""
    s = stream_raw(spark, root, "ny_fire_incidents", max_files_per_trigger, source_dir)

    def with_status(rows: DataFrame) -> DataFrame:
        return checked_rows(rows).withColumn("status", F.when(F.size("failures") == 0, "clean").otherwise("quarantine"))

    schema = T.StructType([*with_status(spark.createDataFrame([], s.schema)).schema.fields, T.StructField("batch_id", T.LongType())])
    folder = job_folder(spark, "ny_validated_ingest", root, source_dir, schema.json())

    def route(batch: DataFrame, batch_id: int) -> None:
        with_status(batch).write.mode("overwrite").partitionBy("status").parquet(f"{folder}/routed/batch_id={batch_id}")

    run_until_caught_up(s.writeStream.foreachBatch(route), f"{folder}/checkpoint")
    return read_folder(spark, f"{folder}/routed", schema)


def sf_calls_stream_upsert(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                           source_dir: str | None = None) -> DataFrame:
    """Curated latest version per call record id, kept current from a stream:
    the state per id is its latest row (newest load, then latest close text)."""
    s = stream_raw(spark, root, "sf_fire_calls", max_files_per_trigger, source_dir)
    cols = s.columns
    others = [c for c in cols if c not in ("id", "data_loaded_at", "close_dttm")]
    agg = s.groupBy("id").agg(F.max(F.struct("data_loaded_at", "close_dttm", *others)).alias("latest"))
    agg = agg.select("id", *[F.col(f"latest.{c}").alias(c) for c in cols if c != "id"])
    return _keyed_job(spark, "sf_calls_upsert", root, agg, ["id"], source_dir).select(*cols)


def stream_sf_zip_incident_bursts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                  source_dir: str | None = None, gap_s: int = 1800,
                                  min_incidents: int = 3) -> DataFrame:
    """Bursts of alarms per ZIP with gaps under 30 minutes.

    The stream lands every parsed alarm (ZIP, time) in an append-only table
    (exactly once through the checkpoint, late rows included); bursts are
    then computed over the whole landed table, so a late alarm can merge or
    split bursts just as it would have on time."""
    s = stream_raw(spark, root, "sf_fire_calls", max_files_per_trigger, source_dir)
    alarms = s.select(F.col("zipcode").alias("zip_code"),
                      parse_wallclock("alarm_dttm", profiles.SF_TIME_PATTERN).alias("alarm_ts"))
    alarms = alarms.filter(F.col("zip_code").isNotNull() & F.col("alarm_ts").isNotNull())
    landed = _append_job(spark, "sf_zip_alarms", root, alarms, source_dir)
    bursts = gap_sessions(landed, "zip_code", "alarm_ts", gap_s)
    return bursts.filter(F.col("incidents") >= min_incidents).select(
        "zip_code", F.col("session_start").alias("burst_start"),
        (F.col("session_last") + F.make_interval(secs=F.lit(gap_s))).alias("burst_end"), "incidents",
    )

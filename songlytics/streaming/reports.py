"""Streaming jobs over play reports.

Reports are landed once, in one folder per batch, with the UTC day they arrived.
Exact copies share that day, however late the report itself is, so a batch is
compared only with files that hold its own days; the others are passed over by
their statistics. Each batch then adds partial results of its own reports: sums,
sets of listeners or sketches of them. Reading a result merges the partial ones.
No batch reads an earlier result.

A batch that is replayed after a stop finds what it had landed before and replaces
its own partial results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlytics.functions.features import utc_day
from songlytics.operators.cleaning import distinct_tracks
from songlytics.operators.plays import song_genres
from songlytics.plans._io import tables
from songlytics.session import materialize, new_work_dir, path_exists
from songlytics.sources.tables import PLAY_COUNTS
from songlytics.streaming import runner

REPORT_COLUMNS = ["user_id", "song_id", "play_count", "reported_at", "received_at"]


def report_stream(spark: SparkSession, folder: str, pattern: str = "play_counts.parquet",
                  files_per_batch: int | None = 1) -> DataFrame:
    return runner.file_stream(spark, folder, PLAY_COUNTS, pattern, files_per_batch)


def _land(spark: SparkSession, batch: DataFrame, landing: str, batch_id: int) -> DataFrame:
    """Store the new reports of a batch and return them, with the day they were counted."""
    own = f"{landing}/batch={batch_id}"
    fresh = batch.dropDuplicates(REPORT_COLUMNS).withColumn("arrived", utc_day("received_at"))
    if path_exists(spark, landing):
        first, last = batch.select(utc_day("received_at").alias("day")).agg(F.min("day"), F.max("day")).first()
        same_days = F.col("arrived").between(F.lit(first), F.lit(last)) | F.col("arrived").isNull()
        stored = spark.read.schema(fresh.schema).parquet(landing).filter(same_days).select(*REPORT_COLUMNS)
        fresh = fresh.join(stored, runner.null_safe_keys(fresh, stored, REPORT_COLUMNS), "left_anti")
    fresh.write.mode("append").parquet(own)
    return spark.read.schema(PLAY_COUNTS).parquet(own).withColumn("day", utc_day("reported_at"))


def _merged_job(spark: SparkSession, folder: str, work: str, pattern: str, files_per_batch: int | None,
                partial: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Land reports and keep ``partial(new reports)`` of every batch; returns all partial results."""
    output = f"{work}/partial"

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = _land(spark, batch, f"{work}/landing", batch_id)
        runner.overwrite_partitions(partial(landed).withColumn("batch", F.lit(batch_id)), output, ["batch"], False)

    runner.run_available(report_stream(spark, folder, pattern, files_per_batch), handle,
                         f"{work}/checkpoint")
    nothing = partial(spark.createDataFrame([], PLAY_COUNTS).withColumn("day", utc_day("reported_at")))
    return spark.read.schema(nothing.schema).parquet(output) if path_exists(spark, output) else nothing


def report_dedup(spark: SparkSession, folder: str, work: str,
                 pattern: str = "play_counts.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Store every distinct report once, whatever the batch boundaries."""
    landing = f"{work}/landing"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _land(spark, batch, landing, batch_id)

    runner.run_available(report_stream(spark, folder, pattern, files_per_batch), handle,
                         f"{work}/checkpoint")
    if not path_exists(spark, landing):
        return spark.createDataFrame([], PLAY_COUNTS)
    return spark.read.schema(PLAY_COUNTS).parquet(landing).select(*REPORT_COLUMNS)


def user_song_totals(spark: SparkSession, folder: str, work: str,
                     pattern: str = "play_counts.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Running totals per (user, song), kept as one set of sums per batch."""
    def partial(reports: DataFrame) -> DataFrame:
        return (reports.filter(F.col("play_count") >= 0).groupBy("user_id", "song_id")
                .agg(F.sum("play_count").alias("plays"), F.count("*").alias("reports"),
                     F.max("reported_at").alias("last_reported")))

    parts = _merged_job(spark, folder, work, pattern, files_per_batch, partial)
    return parts.groupBy("user_id", "song_id").agg(
        F.sum("plays").alias("plays"), F.sum("reports").alias("reports"),
        F.max("last_reported").alias("last_reported"))


def genre_plays_daily(spark: SparkSession, folder: str, work: str, catalogue: DataFrame,
                      genre_labels: DataFrame, pattern: str = "play_counts.parquet",
                      files_per_batch: int | None = 1) -> DataFrame:
    """Plays and listeners per (day, genre); late reports count on the day they belong to.

    Batches keep their plays per listener, so that one who is in several
    batches counts once.
    """
    genres = materialize(spark, song_genres(catalogue, genre_labels).select("song_id", "genre"))

    def partial(reports: DataFrame) -> DataFrame:
        return (reports.filter(F.col("play_count") >= 0).join(genres, "song_id")
                .groupBy("day", "genre", "user_id").agg(F.sum("play_count").alias("plays")))

    parts = _merged_job(spark, folder, work, pattern, files_per_batch, partial)
    per_user = parts.groupBy("day", "genre", "user_id").agg(F.sum("plays").alias("plays"))
    return per_user.groupBy("day", "genre").agg(F.sum("plays").alias("plays"), F.count("*").alias("listeners"))


def trending_songs(spark: SparkSession, folder: str, work: str, catalogue: DataFrame,
                   top: int = 10, pattern: str = "play_counts.parquet",
                   files_per_batch: int | None = 1) -> DataFrame:
    """The ``top`` most-played songs of each day with titles, kept current."""
    titles = (distinct_tracks(catalogue.select("track_id", "song_id", "title"))
              .groupBy("song_id").agg(F.min(F.struct("track_id", "title")).alias("t"))
              .select("song_id", F.col("t.title").alias("title")))

    def partial(reports: DataFrame) -> DataFrame:
        return (reports.filter(F.col("play_count") >= 0).groupBy("day", "song_id")
                .agg(F.sum("play_count").alias("plays")))

    parts = _merged_job(spark, folder, work, pattern, files_per_batch, partial)
    totals = parts.groupBy("day", "song_id").agg(F.sum("plays").alias("plays"))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("plays"), F.asc("song_id"))).cast("int"))
    return (ranked.filter(F.col("rank") <= top).join(titles, "song_id", "left")
            .select("day", "rank", "song_id", "plays", "title"))


def late_reports(spark: SparkSession, folder: str, work: str, late_after_hours: int = 24,
                 pattern: str = "play_counts.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Reports, late reports, largest delay and late share per day."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("reported_at")

    def partial(reports: DataFrame) -> DataFrame:
        return reports.groupBy("day").agg(
            F.count("*").alias("reports"),
            F.count(F.when(delay_us > F.lit(late_after_hours * 3_600_000_000), True)).alias("late"),
            F.max(delay_us).alias("delay"))

    parts = _merged_job(spark, folder, work, pattern, files_per_batch, partial)
    return (parts.groupBy("day").agg(F.sum("reports").alias("reports"), F.sum("late").alias("late"),
                                     F.floor(F.max("delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"))
            .withColumn("late_share", F.col("late") / F.col("reports"))
            .select("day", "reports", "late", "max_delay_s", "late_share"))


def active_listeners_approx(spark: SparkSession, folder: str, work: str, sketch_size: int = 14,
                            pattern: str = "play_counts.parquet",
                            files_per_batch: int | None = 1) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per day, exact report count.

    Each batch keeps one sketch per day with 2**``sketch_size`` registers (14:
    off by 1% or so); the sketches of a day are merged when read.
    """
    def partial(reports: DataFrame) -> DataFrame:
        return (reports.filter(F.col("play_count") >= 0).groupBy("day")
                .agg(F.hll_sketch_agg("user_id", sketch_size).alias("listeners"), F.count("*").alias("reports")))

    parts = _merged_job(spark, folder, work, pattern, files_per_batch, partial)
    return parts.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners_approx"), F.sum("reports").alias("reports"))


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, name)


def stream_report_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct play reports after streaming the whole report table."""
    return report_dedup(spark, data_dir, _work(spark, "stream_report_dedup", work_dir), files_per_batch=None)


def stream_user_song_totals(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Per listener and song: plays, reports and last report, upserted per batch."""
    return user_song_totals(spark, data_dir, _work(spark, "stream_user_song_totals", work_dir), files_per_batch=None)


def stream_genre_plays_daily(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Daily plays and listeners per genre from the report stream."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    return genre_plays_daily(spark, data_dir, _work(spark, "stream_genre_plays_daily", work_dir),
                             tracks, labels, files_per_batch=None)


def stream_trending_songs(spark: SparkSession, data_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """The ten most-played songs of each day, kept current."""
    (tracks,) = tables(spark, data_dir, "tracks")
    return trending_songs(spark, data_dir, _work(spark, "stream_trending_songs", work_dir), tracks,
                          files_per_batch=None)


def stream_late_reports(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Per day: how many reports arrived more than a day after they were counted."""
    return late_reports(spark, data_dir, _work(spark, "stream_late_reports", work_dir), files_per_batch=None)


def stream_active_listeners_approx(spark: SparkSession, data_dir: str,
                                   work_dir: str | None = None) -> DataFrame:
    """Approximate distinct active listeners per day."""
    return active_listeners_approx(spark, data_dir,
                                   _work(spark, "stream_active_listeners_approx", work_dir),
                                   files_per_batch=None)

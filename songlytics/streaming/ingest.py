"""Streaming ingest of track files and lyric lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.operators import catalogue as cat
from songlytics.operators.cleaning import distinct_tracks
from songlytics.plans._io import tables
from songlytics.session import materialize, new_work_dir, path_exists
from songlytics.sources import lyrics as lyr
from songlytics.sources import track_files as tf
from songlytics.sources.tables import LYRIC_LINES, TRACK_COLUMNS, TRACK_FILES
from songlytics.streaming import runner

BAG_COLUMNS = ["file_name", "line_no", "track_id", "lyrics_id", "word", "count"]
PARSED_SCHEMA = ("kind string, file_name string, line_no bigint, track_id string, lyrics_id bigint, word string, "
                 "count int, line string, reason string, batch int")
#: Files of a lyric delivery share this many folders, however many there are.
FILE_BUCKETS = 64
#: Lines that one task decodes, each into a row per word.
LINES_PER_TASK = 5_000
#: Batches of deliveries after which the catalogue is written anew.
COMPACT_AFTER = 50


def _snapshot(spark: SparkSession, work: str) -> tuple[int, DataFrame]:
    """The last batch that the newest complete snapshot holds, and its rows."""
    folders = spark.read.parquet(f"{work}/snapshots_done").agg(F.max("upto")).first()[0]
    return folders, spark.read.parquet(f"{work}/snapshots/{folders + 1}")


def _write_snapshot(spark: SparkSession, rows: DataFrame, work: str, upto: int) -> None:
    """Store the catalogue as of batch ``upto``; it counts once its name is noted."""
    rows.write.mode("overwrite").parquet(f"{work}/snapshots/{upto + 1}")
    spark.createDataFrame([(upto,)], "upto int").write.mode("append").parquet(f"{work}/snapshots_done")


def current_catalogue(spark: SparkSession, work: str) -> DataFrame:
    """The newest snapshot with all later deliveries merged in, newest delivery per track winning."""
    upto, rows = _snapshot(spark, work)
    if path_exists(spark, f"{work}/deliveries"):
        later = spark.read.schema(f"{rows.schema.toDDL()}, batch int").parquet(f"{work}/deliveries").filter(F.col("batch") > upto)
        rows = rows.unionByName(later.select(*rows.columns))
    return cat.newest_per_track(rows)


def track_ingest(spark: SparkSession, folder: str, work: str, base: DataFrame,
                 pattern: str = "track_files.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Merge delivered files into a catalogue that starts as ``base``.

    A batch only writes its own deliveries. They are merged with the last
    snapshot of the catalogue when it is read, so the newest delivery wins
    whatever the arrival order. Every ``COMPACT_AFTER`` batches the merged
    catalogue becomes the next snapshot, and earlier deliveries are not read
    again.
    """
    if not path_exists(spark, f"{work}/snapshots_done/_SUCCESS"):
        start = distinct_tracks(base.select(*TRACK_COLUMNS))
        _write_snapshot(spark, start.withColumn("modified_at", F.lit(None).cast("timestamp"))
                        .withColumn("path", F.lit(None).cast("string")), work, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        for rows, name in ((tf.rejected_files(batch), "rejects"), (tf.deliveries(batch), "deliveries")):
            runner.overwrite_partitions(rows.withColumn("batch", F.lit(batch_id)), f"{work}/{name}", ["batch"])
        if batch_id - _snapshot(spark, work)[0] >= COMPACT_AFTER:
            _write_snapshot(spark, current_catalogue(spark, work), work, batch_id)

    stream = runner.file_stream(spark, folder, TRACK_FILES, pattern, files_per_batch)
    runner.run_available(stream, handle, f"{work}/checkpoint")
    return current_catalogue(spark, work).select(*TRACK_COLUMNS)


def lyric_ingest(spark: SparkSession, folder: str, work: str,
                 pattern: str = "lyric_lines.parquet", files_per_batch: int | None = 1) -> tuple[DataFrame, DataFrame]:
    """Decode lyric lines as they arrive; returns (bags, rejects).

    Lines are logged once per (file_name, line_no), in buckets of files.
    Vocabulary lines are kept in a table of their own. A line is decoded in the
    batch in which both it and its file's vocabulary are there for the first
    time; lines still without a vocabulary are rejects when the result is read.
    """
    log, lists, parsed = f"{work}/lines", f"{work}/vocabularies", f"{work}/parsed"
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")

    def stored_lists() -> DataFrame:
        return spark.read.schema(f"{LYRIC_LINES.toDDL()}, batch int").parquet(lists)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("bucket", bucket).withColumn("batch", F.lit(batch_id))
        runner.append_new_rows(spark, arrived, log, ["file_name", "line_no"], ["bucket"])
        logged = runner.stored_partitions(spark, arrived, log, ["bucket"])
        own, earlier = logged.filter(F.col("batch") == batch_id), logged.filter(F.col("batch") < batch_id)
        new_lists = own.filter(F.col("line").startswith("%")).select("file_name", "line_no", "line", "batch")
        runner.overwrite_partitions(new_lists, lists, ["batch"])
        known = stored_lists().filter(F.col("batch") <= batch_id)
        first_now = known.groupBy("file_name").agg(F.min("batch").alias("since")).filter(F.col("since") == batch_id)
        ready = own.filter(~F.col("line").startswith("%")).unionByName(earlier.join(first_now.select("file_name"), "file_name", "left_semi"))
        ready = materialize(spark, ready.select("file_name", "line_no", "line"))
        ready = ready.repartition(1 + ready.count() // LINES_PER_TASK, "file_name", "line_no")
        needed = known.select("file_name", "line_no", "line").join(ready.select("file_name").distinct(), "file_name", "left_semi")
        checked = lyr.check_lines(ready.unionByName(needed))
        bags = lyr.decode(lyr.valid_lines(checked), checked.vocabulary).withColumn("kind", F.lit("bag"))
        bad = lyr.rejects(checked).filter(F.col("reason") != "no vocabulary").withColumn("kind", F.lit("reject"))
        out = bags.select("kind", *BAG_COLUMNS).unionByName(bad, allowMissingColumns=True)
        runner.overwrite_partitions(out.withColumn("batch", F.lit(batch_id)), parsed, ["batch"], gather=False)

    stream = runner.file_stream(spark, folder, LYRIC_LINES, pattern, files_per_batch)
    runner.run_available(stream, handle, f"{work}/checkpoint")
    if not path_exists(spark, log):
        nothing = lyr.check_lines(spark.createDataFrame([], LYRIC_LINES))
        return lyr.decode(lyr.valid_lines(nothing), nothing.vocabulary), lyr.rejects(nothing)
    lines = spark.read.schema(LYRIC_LINES).parquet(log)
    waiting = lines.join(stored_lists().select("file_name").distinct(), "file_name", "left_anti")
    out = spark.read.schema(PARSED_SCHEMA).parquet(parsed)
    rejects = out.filter(F.col("kind") == "reject").select("file_name", "line_no", "line", "reason")
    return (out.filter(F.col("kind") == "bag").select(*BAG_COLUMNS),
            rejects.unionByName(lyr.rejects(lyr.check_lines(waiting))))


def stream_track_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The catalogue after streaming every delivered track file into it."""
    (tracks,) = tables(spark, data_dir, "tracks")
    work = work_dir.rstrip("/") if work_dir else new_work_dir(spark, "stream_track_ingest")
    merged = track_ingest(spark, data_dir, work, tracks, files_per_batch=None)
    return merged.select("track_id", "song_id", "title", "duration", "loudness", "year")


def stream_lyric_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decoded lyric bags after streaming every lyric line."""
    work = work_dir.rstrip("/") if work_dir else new_work_dir(spark, "stream_lyric_ingest")
    bags, _ = lyric_ingest(spark, data_dir, work, files_per_batch=None)
    return bags

"""Streaming jobs over input split into many files: equal to the batch answer.

The table is cut into several Parquet files in stored order and streamed one
file per micro-batch; a second run over the same checkpoint after more files
arrive shows that a restart neither loses nor repeats rows.
"""

import os
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from songlytics.operators.plays import user_song_plays
from songlytics.plans import ingest, lyrics
from songlytics.sources.tables import PLAY_COUNTS, read_table
from songlytics.streaming import ingest as s_ingest
from songlytics.streaming import phrases as s_phrases
from songlytics.streaming import reports as s_reports
from songlytics.streaming import runner
from tests.oracle import assert_same, duck


def split_table(src: str, dest: str, parts: int, order=None) -> list[str]:
    """Write ``src`` as ``parts`` files in stored order with rising times."""
    table = pq.read_table(src)
    if order is not None:
        table = table.take(order)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def report_parts(sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    split_table(os.path.join(sf_dir, "play_counts.parquet"), folder, 4)
    return folder


def run(job, spark, folder, work, **kw):
    return job(spark, folder, work, pattern="*.parquet", files_per_batch=1, **kw)


def test_report_dedup_equals_distinct_rows(spark, sf_dir, report_parts, tmp_path):
    got = run(s_reports.report_dedup, spark, report_parts, str(tmp_path))
    assert_same(got, duck(sf_dir), "SELECT DISTINCT * FROM play_counts")


def test_user_song_totals(spark, sf_dir, report_parts, tmp_path):
    got = run(s_reports.user_song_totals, spark, report_parts, str(tmp_path))
    sql = """SELECT user_id, song_id, CAST(sum(play_count) AS BIGINT) AS plays, count(*) AS reports,
                    max(reported_at) AS last_reported
             FROM (SELECT DISTINCT * FROM play_counts) WHERE play_count >= 0 GROUP BY ALL"""
    assert_same(got, duck(sf_dir), sql)


def test_daily_rollups(spark, sf_dir, report_parts, tmp_path):
    from songlytics.sources.tables import read_table
    tracks = read_table(spark, sf_dir, "tracks")
    labels = read_table(spark, sf_dir, "genre_labels")
    got = run(s_reports.genre_plays_daily, spark, report_parts, str(tmp_path / "g"),
              catalogue=tracks, genre_labels=labels)
    sql = """SELECT CAST(reported_at AS DATE) AS day, genre, CAST(sum(play_count) AS BIGINT) AS plays,
                    count(DISTINCT user_id) AS listeners
             FROM (SELECT DISTINCT * FROM play_counts) r
             JOIN (SELECT DISTINCT track_id, song_id FROM tracks) USING (song_id)
             JOIN (SELECT DISTINCT track_id, genre FROM genre_labels WHERE genre IS NOT NULL) USING (track_id)
             WHERE play_count >= 0 GROUP BY ALL"""
    assert_same(got, duck(sf_dir), sql)
    late = run(s_reports.late_reports, spark, report_parts, str(tmp_path / "l"))
    sql = """SELECT CAST(reported_at AS DATE) AS day, count(*) AS reports,
                    count(CASE WHEN received_at - reported_at > INTERVAL 24 HOUR THEN 1 END) AS late,
                    CAST(floor(max(epoch_us(received_at) - epoch_us(reported_at)) / 1000000) AS BIGINT) AS max_delay_s,
                    count(CASE WHEN received_at - reported_at > INTERVAL 24 HOUR THEN 1 END) / count(*) AS late_share
             FROM (SELECT DISTINCT * FROM play_counts) GROUP BY ALL"""
    assert_same(late, duck(sf_dir), sql)


def test_daily_songs_and_listeners(spark, sf_dir, report_parts, tmp_path):
    con = duck(sf_dir)
    got = run(s_reports.trending_songs, spark, report_parts, str(tmp_path / "t"), catalogue=read_table(spark, sf_dir, "tracks"))
    assert_same(got.drop("title"), con, """
        WITH p AS (SELECT CAST(reported_at AS DATE) AS day, song_id, CAST(sum(play_count) AS BIGINT) AS plays
                   FROM (SELECT DISTINCT * FROM play_counts) WHERE play_count >= 0 GROUP BY ALL)
        SELECT day, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
          SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, song_id) AS rank FROM p) WHERE rank <= 10""")
    listeners = run(s_reports.active_listeners_approx, spark, report_parts, str(tmp_path / "a"))
    want = con.execute("""SELECT CAST(reported_at AS DATE), count(DISTINCT user_id), count(*) FROM (SELECT DISTINCT * FROM play_counts)
                          WHERE play_count >= 0 GROUP BY ALL""").fetchall()
    found = {r["day"]: r for r in listeners.collect()}
    assert len(found) == len(want)
    for day, users, reports in want:
        assert found[day]["reports"] == reports and abs(found[day]["listeners_approx"] - users) <= 0.03 * users


def test_compacted_catalogue_keeps_newer_deliveries(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(s_ingest, "COMPACT_AFTER", 2)
    n = pq.read_metadata(os.path.join(sf_dir, "track_files.parquet")).num_rows
    split_table(os.path.join(sf_dir, "track_files.parquet"), str(tmp_path / "in"), 4, order=list(range(n))[::-1])
    got = run(s_ingest.track_ingest, spark, str(tmp_path / "in"), str(tmp_path / "w"), base=read_table(spark, sf_dir, "tracks"))
    assert sorted(os.listdir(tmp_path / "w" / "snapshots")) == ["0", "2", "4"]
    assert_same(got, duck(sf_dir), ingest.CATALOGUE_UPSERT_SQL)


def test_restart_neither_loses_nor_repeats(spark, sf_dir, tmp_path):
    src = os.path.join(sf_dir, "play_counts.parquet")
    first = str(tmp_path / "in")
    paths = split_table(src, first, 4)
    held = [p + ".held" for p in paths[2:]]
    for p, h in zip(paths[2:], held):
        os.rename(p, h)
    work = str(tmp_path / "work")
    partial = run(s_reports.user_song_totals, spark, first, work).count()
    for p, h in zip(paths[2:], held):
        os.rename(h, p)
    got = run(s_reports.user_song_totals, spark, first, work)
    assert partial <= got.count()
    sql = """SELECT user_id, song_id, CAST(sum(play_count) AS BIGINT) AS plays, count(*) AS reports,
                    max(reported_at) AS last_reported
             FROM (SELECT DISTINCT * FROM play_counts) WHERE play_count >= 0 GROUP BY ALL"""
    assert_same(got, duck(sf_dir), sql)


def test_track_ingest_matches_batch_merge(spark, sf_dir, tmp_path):
    from songlytics.sources.tables import read_table
    folder = str(tmp_path / "files")
    n = pq.read_metadata(os.path.join(sf_dir, "track_files.parquet")).num_rows
    # Newest deliveries first, so older ones arrive later and must not win.
    split_table(os.path.join(sf_dir, "track_files.parquet"), folder, 3, order=list(range(n))[::-1])
    got = run(s_ingest.track_ingest, spark, folder, str(tmp_path / "w"),
              base=read_table(spark, sf_dir, "tracks"))
    assert_same(got, duck(sf_dir), ingest.CATALOGUE_UPSERT_SQL)


def test_lyric_ingest_decodes_lines_before_vocabulary(spark, sf_dir, tmp_path):
    table = pq.read_table(os.path.join(sf_dir, "lyric_lines.parquet"))
    lines = table.column("line").to_pylist()
    vocab = [i for i, s in enumerate(lines) if s.startswith("%")]
    rest = [i for i in range(len(lines)) if i not in set(vocab)]
    folder = str(tmp_path / "lines")
    split_table(os.path.join(sf_dir, "lyric_lines.parquet"), folder, 3, order=rest + vocab)
    bags, rejects = run(s_ingest.lyric_ingest, spark, folder, str(tmp_path / "w"))
    con = duck(sf_dir)
    assert_same(bags, con, lyrics.PARSE_LYRICS_SQL)
    assert_same(rejects, con, lyrics.LYRIC_REJECTS_SQL)


def test_table_of_part_files_streams_like_one_file(spark, small_dir, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, "play_counts.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "data" / "play_counts.parquet"))
    seen = s_reports.stream_report_dedup(spark, str(tmp_path / "data"))
    assert seen.count() == table.distinct().count()


@pytest.mark.parametrize("job", ["stream_genre_plays_daily", "stream_active_listeners_approx", "stream_user_song_totals",
                                 "stream_trending_songs", "stream_report_dedup", "stream_late_reports"])
def test_backlog_of_small_report_files_is_one_batch(spark, small_dir, tmp_path, job):
    for name in ("tracks", "genre_labels"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    read_table(spark, small_dir, "play_counts").repartition(6).write.parquet(str(tmp_path / "play_counts.parquet"))
    got = getattr(s_reports, job)(spark, str(tmp_path), str(tmp_path / "work"))
    assert got.count() > 0
    assert os.listdir(tmp_path / "work" / "checkpoint" / "commits").count("0") == 1
    assert not os.path.exists(tmp_path / "work" / "checkpoint" / "commits" / "1")
    assert not [f for f in os.listdir(tmp_path / "work" / "landing" / "batch=0") if "=" in f]


def test_backlog_of_small_lyric_files_is_one_batch(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "lyric_lines")
    lines.repartition(6).write.parquet(str(tmp_path / "lyric_lines.parquet"))
    got = s_ingest.stream_lyric_ingest(spark, str(tmp_path), str(tmp_path / "work"))
    assert_same(got, duck(small_dir), lyrics.PARSE_LYRICS_SQL)
    assert not os.path.exists(tmp_path / "work" / "checkpoint" / "commits" / "1")


def test_backlog_of_small_phrase_files_is_one_batch(spark, small_dir, tmp_path):
    for name in ("lyric_lines", "genre_labels"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    phrases = read_table(spark, small_dir, "phrases")
    phrases.repartition(4).write.parquet(str(tmp_path / "phrases.parquet"))
    got = s_phrases.stream_phrase_genre(spark, str(tmp_path), str(tmp_path / "work"))
    assert got.count() == phrases.count()
    assert not os.path.exists(tmp_path / "work" / "checkpoint" / "commits" / "1")


def test_later_batches_read_only_the_days_they_touch(spark, tmp_path):
    target = str(tmp_path / "landed")
    rows = spark.createDataFrame([(d, i) for d in range(5) for i in range(3)], "day int, id int")
    runner.append_new_rows(spark, rows, target, ["day", "id"], ["day"])
    batch = spark.createDataFrame([(3, 1), (3, 9)], "day int, id int")
    stored = runner.stored_partitions(spark, batch, target, ["day"])
    assert "day" in stored._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert {f.split("day=")[1][0] for f in [r[0] for r in stored.select(F.input_file_name()).distinct().collect()]} == {"3"}
    runner.append_new_rows(spark, batch, target, ["day", "id"], ["day"])
    assert spark.read.parquet(target).count() == 16


def test_totals_survive_a_stop_between_landing_and_sums(spark, sf_dir, tmp_path, monkeypatch):
    plays = read_table(spark, sf_dir, "play_counts")
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    plays.repartition(3).write.parquet(source)
    write, calls = runner.overwrite_partitions, []

    def stops_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(*args)

    monkeypatch.setattr(runner, "overwrite_partitions", stops_once)
    with pytest.raises(Exception, match="stopped"):
        s_reports.user_song_totals(spark, source, work, "*.parquet")
    got = s_reports.user_song_totals(spark, source, work, "*.parquet")
    want = user_song_plays(plays)
    columns = ["user_id", "song_id", "plays", "reports"]
    assert got.select(columns).exceptAll(want.select(columns)).isEmpty()
    assert got.count() == want.count()


def test_sums_of_a_batch_are_written_by_the_tasks_that_made_them(spark, sf_dir, tmp_path):
    read_table(spark, sf_dir, "play_counts").write.parquet(str(tmp_path / "in"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        s_reports.user_song_totals(spark, str(tmp_path / "in"), str(tmp_path / "work"), "*.parquet", None)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len([f for f in os.listdir(tmp_path / "work" / "partial" / "batch=0") if f.endswith(".parquet")]) > 1


def test_daily_plays_are_shuffled_once_a_batch(spark, tmp_path, monkeypatch):
    """Reports with copies in one batch and across two, unusable counts and missing fields."""
    day, later = datetime(2024, 5, 1, 9), datetime(2024, 5, 2, 9)
    rows = [("u1", "s1", 2, day, day), ("u1", "s1", 2, day, day), ("u1", "s1", 3, day, later), ("u2", "s1", 0, day, day),
            ("u2", "s1", None, day, day), ("u2", "s2", -1, day, day), ("u2", None, 4, day, day), ("u3", "s9", 5, day, day)]
    more = [("u1", "s1", 2, day, day), ("u1", "s2", 7, day, later), ("u3", "s2", 1, None, later), (None, "s2", 1, later, later)]
    for part in (rows, more):
        spark.createDataFrame(part, PLAY_COUNTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        time.sleep(0.1)
    tracks = spark.createDataFrame([("t1", "s1", 2000), ("t2", "s1", 2001), ("t3", "s2", 2002)], "track_id string, song_id string, year int")
    labels = spark.createDataFrame([("t1", "rock"), ("t2", "rock"), ("t3", "pop"), ("t3", None)], "track_id string, genre string")
    write, plans = runner.overwrite_partitions, []

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(runner, "overwrite_partitions", noted)
    got = run(s_reports.genre_plays_daily, spark, str(tmp_path / "in"), str(tmp_path / "w"), catalogue=tracks, genre_labels=labels)
    assert {tuple(r) for r in got.collect()} == {
        (day.date(), "rock", 10, 2), (day.date(), "pop", 7, 1), (None, "pop", 1, 1), (later.date(), "pop", 1, 1)}
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]

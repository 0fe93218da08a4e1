"""Small hand-built inputs for bag-text parsing and lyric-line decoding."""

from pyspark.sql import Row
from pyspark.sql import functions as F
from songlytics.sources import lyrics as src


def test_lyric_lines_edge_cases(spark):
    # Made-up lyric file: vocabulary indexed from 1, then odd data lines.
    rows = [
        ("f", 1, "# comment"),
        ("f", 2, "%i,the,love,lord,beat,road\r"),
        ("f", 3, "T1,101,1:2,3:1,6:4"),
        ("f", 4, "T5,105"),
        ("f", 5, "   \r"),
        ("f", 6, "T9,109,1:2,1:5"),
        ("f", 7, "T8,108,0:1"),
        ("f", 8, "T8,108,99:1"),
        ("f", 9, "T8,108,3:x"),
        ("f", 10, "T8,abc,3:1"),
        ("f", 11, "T8,108,3"),
        ("f", 12, "%ignored,later"),
        ("g", 1, "T7,107,1:1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = src.check_lines(lines)
    bags = {}
    for r in src.decode(src.valid_lines(parsed), parsed.vocabulary).collect():
        bags.setdefault(r["track_id"], {})
        if r["word"] is not None:
            bags[r["track_id"]][r["word"]] = r["count"]
    assert bags == {"T1": {"i": 2, "love": 1, "road": 4}, "T5": {}, "T9": {"i": 5}}
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in src.rejects(parsed).collect()}
    assert reasons == {("f", 7): "index out of range", ("f", 8): "index out of range",
                       ("f", 9): "bad count", ("f", 10): "bad lyrics id",
                       ("f", 11): "bad pair", ("g", 1): "no vocabulary"}
    vocab = [r["word"] for r in src.vocabulary(lines).filter("file_name = 'f'")
             .orderBy("word_index").collect()]
    assert vocab == ["i", "the", "love", "lord", "beat", "road"]


def test_bags_of_many_lines_are_decoded_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(src, "LINES_PER_TASK", 10)
    rows = [("f", 1, "%one,two")] + [("f", n, f"TR{n % 100},{n},1:{n},2:1") for n in range(2, 202)]
    bags = src.track_bags(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert bags.select(F.spark_partition_id()).distinct().count() > 10
    assert {(r["track_id"], r["word"], r["count"]) for r in bags.collect()} == {
        (f"TR{n % 100}", word, count) for n in range(2, 102) for word, count in (("one", n), ("two", 1))}


def test_labels_join_bags_before_their_words_are_decoded(spark):
    lines = [("f", 1, "%sea,sky"), ("f", 2, "T1,1,1:2,2:1"), ("f", 3, "T2,2,1:1"), ("f", 4, "T3,3")]
    table = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    genres = spark.createDataFrame([("T1", "Rock"), ("T3", "Folk"), ("T4", "Jazz")], "track_id string, genre string")
    bags = src.track_bags(table, genres)
    assert sorted(map(str, bags.select("track_id", "genre", "word", "count").collect())) == sorted(map(str, [
        Row(track_id="T1", genre="Rock", word="sea", count=2), Row(track_id="T1", genre="Rock", word="sky", count=1),
        Row(track_id="T3", genre="Folk", word=None, count=None)]))
    plan = bags._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join Inner")  # the join feeds the step that makes one row per word

"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema keeps types stable across deliveries (no
inference pass, no column turning into strings because of one odd value) and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L, _TS = (T.StringType(), T.DoubleType(), T.IntegerType(),
                       T.LongType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Catalogue columns in table order; the track-file groups reuse them.
ANALYSIS_FIELDS = [
    ("track_id", _S), ("duration", _D), ("loudness", _D), ("tempo", _D),
    ("time_signature", _I), ("time_signature_confidence", _D),
    ("key", _I), ("mode", _I),
]
METADATA_FIELDS = [
    ("song_id", _S), ("title", _S), ("artist_id", _S), ("artist_name", _S),
    ("artist_location", _S), ("artist_latitude", _D), ("artist_longitude", _D),
    ("artist_hotttnesss", _D), ("song_hotttnesss", _D),
]
MUSICBRAINZ_FIELDS = [("year", _I)]

TRACK_COLUMNS = [
    "track_id", "song_id", "title", "artist_id", "artist_name",
    "artist_location", "artist_latitude", "artist_longitude",
    "artist_hotttnesss", "song_hotttnesss", "duration", "loudness", "tempo",
    "time_signature", "time_signature_confidence", "key", "mode", "year",
]
_FIELD_TYPES = dict(ANALYSIS_FIELDS + METADATA_FIELDS + MUSICBRAINZ_FIELDS)

TRACKS = _struct(*[(c, _FIELD_TYPES[c]) for c in TRACK_COLUMNS])
TRACK_FILES = _struct(
    ("path", _S), ("modified_at", _TS),
    ("analysis", T.ArrayType(_struct(*ANALYSIS_FIELDS))),
    ("metadata", T.ArrayType(_struct(*METADATA_FIELDS))),
    ("musicbrainz", T.ArrayType(_struct(*MUSICBRAINZ_FIELDS))),
)
GENRE_LABELS = _struct(("track_id", _S), ("genre", _S))
STYLE_LABELS = _struct(("track_id", _S), ("style", _S))
PLAY_COUNTS = _struct(("user_id", _S), ("song_id", _S), ("play_count", _L),
                      ("reported_at", _TS), ("received_at", _TS))
LYRIC_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))
PHRASES = _struct(("phrase_id", _L), ("submitted_at", _TS), ("user_id", _S),
                  ("text", _S), ("bag", _S))
STOP_WORDS = _struct(("word", _S))
TEXT_FILES = _struct(("path", _S), ("content", _S))

SCHEMAS: dict[str, T.StructType] = {
    "tracks": TRACKS,
    "track_files": TRACK_FILES,
    "genre_labels": GENRE_LABELS,
    "style_labels": STYLE_LABELS,
    "play_counts": PLAY_COUNTS,
    "lyric_lines": LYRIC_LINES,
    "phrases": PHRASES,
    "stop_words": STOP_WORDS,
    "lyric_files": TEXT_FILES,
    "catalogue_csv": TEXT_FILES,
    "label_csv": TEXT_FILES,
    "history_csv": TEXT_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

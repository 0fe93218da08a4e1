"""Streaming genre prediction for submitted phrases with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.operators import classify as nb
from songlytics.plans import classify as jobs
from songlytics.session import new_work_dir
from songlytics.sources.tables import PHRASES
from songlytics.streaming import runner


def phrase_genre_stream(spark: SparkSession, folder: str, work: str, model_dir: str,
                        pattern: str = "phrases.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Classify phrases as they arrive with the model saved in ``model_dir``.

    The model tables are loaded once before the stream starts; each phrase is
    stored once (keyed by phrase_id), so a replayed batch adds nothing.
    """
    model: nb.NaiveBayesModel = jobs.load_model(spark, model_dir)
    output = f"{work}/predictions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = jobs.classify_phrases(batch, model)
        rows = batch.select("phrase_id", "submitted_at").join(scored, "phrase_id")
        runner.append_new_rows(spark, rows, output, ["phrase_id"])

    stream = runner.file_stream(spark, folder, PHRASES, pattern, files_per_batch)
    runner.run_available(stream, handle, f"{work}/checkpoint")
    return spark.read.parquet(output).select("phrase_id", "submitted_at", "genre", "score")


def stream_phrase_genre(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Genre predictions for the phrase stream; the model is fitted and saved first."""
    work = work_dir.rstrip("/") if work_dir else new_work_dir(spark, "stream_phrase_genre")
    model = jobs.fit_all_labelled(spark, data_dir)
    jobs.save_model(spark, model, f"{work}/model")
    return phrase_genre_stream(spark, data_dir, work, f"{work}/model", files_per_batch=None)

"""songlytics: music catalogue, listening and lyrics analytics on Spark.

The package is organised by layer:

* ``sources``   readers and writers for the raw tables, lyric files, track
  files and CSV exports, all with declared schemas;
* ``functions`` column expressions (feature repair, scaling, distances,
  bag-text parsing) that stay inside Spark's generated code;
* ``operators`` DataFrame-to-DataFrame building blocks (cleaning, trends,
  word statistics, naive Bayes, k-means, nearest neighbours);
* ``plans``     end-to-end jobs that read the tables from a folder and
  compose operators; every job takes ``(spark, data_dir)``;
* ``streaming`` Structured Streaming versions of the report, ingest and
  classification jobs.
"""

__version__ = "0.1.0"

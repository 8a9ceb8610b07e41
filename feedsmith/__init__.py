"""feedsmith: news-feed analytics as composable Spark DataFrame jobs.

The package turns behaviour logs into click-through statistics and smoothed
per-user negative-feedback ("gray") lists, curates article collections with
keyword, lexicon, taxonomy and flag rules, and prepares text-classification
data (segmentation, TF-IDF, vocabulary, reproducible splits, LIBSVM export).

Layout:

* ``functions``  Column-level helpers (strict integer parsing, hashing,
  decimal formatting, word-list predicates, segmentation).
* ``sources``    Readers: delimited lines, raw log envelopes, store cells,
  backup dumps, dictionaries.
* ``sinks``      Writers: delimited text, LIBSVM, serving snapshots.
* ``operators``  DataFrame -> DataFrame transforms, grouped by domain.
* ``plans``      End-to-end jobs that read a folder of tables and return (or
  write) results.
* ``streaming``  Incremental daily count slices (batch and Structured
  Streaming).
* ``jobs``       Command-line entry that runs one write job by name.
"""

__version__ = "0.1.0"

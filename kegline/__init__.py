"""kegline: layered (raw, curated, aggregate) batch analytics for a paged
brewery-directory feed, built as DataFrame operators that run on Spark.

Subpackages:

- ``functions``: column expressions (text cleaning, coordinates, JSON, time).
- ``sources``: readers for the record archive, feed pages, raw JSON layouts
  and storage listings, plus snapshot selection.
- ``operators``: DataFrame-to-DataFrame transforms (conform, clean, count,
  quality checks, history, geo pairs, linking, sampling, imputation).
- ``plans``: composed jobs, each a function of ``(spark, root)`` that reads
  the tables under ``root`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

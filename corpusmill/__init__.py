"""corpusmill: turn raw crawl trees and social-media staging exports into clean,
tokenized document tables with Spark DataFrames.

Sub-packages:

* ``sources``   -- readers for crawl trees, staging exports and dictionary files
* ``functions`` -- reusable column expressions (whitespace, times, URLs, markup)
* ``operators`` -- DataFrame -> DataFrame steps (routing, extraction, segmentation, ...)
* ``sinks``     -- versioned Parquet tables with append / insert / replace / upsert
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- incremental versions of the ingest jobs on Structured Streaming
"""

__version__ = "0.1.0"

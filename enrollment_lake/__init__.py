"""Spark-native batch analytics for school-census enrollment extracts.

The package stages raw extract files (pipe-separated text, workbooks, ZIP
archives) as all-string Parquet tables, turns the lookup sheets into
dimensions, curates one wide 25-column enrollment table, publishes it over
JDBC and answers reporting and data-quality questions over it.

Every step is a plain function over DataFrames, so Catalyst plans the whole
chain: lookups are broadcast only after their size is checked, aggregations
combine map-side before they shuffle, and nothing but small plan-time
metadata (header names, stage names for a pivot) is brought to the driver.

Layout:

* ``functions``: Column expressions (code lists, age parsing, name cleanup).
* ``operators``: generic DataFrame operators (lookups, top-k, versions,
  sampling, unpivot).
* ``sources``: scans and sinks (lake Parquet, delimited lines and files,
  workbooks, ZIP archives, JDBC).
* ``plans``: the enrollment-specific dimensions, curation and reports.
* ``streaming``: Structured Streaming variants of staging and reports.
* ``jobs``: entry points taking ``(spark, base_dir)`` that read the lake
  tables under ``base_dir`` and run one job each.
"""

__version__ = "0.1.0"

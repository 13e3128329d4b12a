"""padron: curation and reporting jobs for census, health-facility and mortality data on Spark.

Sub-packages:

* ``sources``   readers and writers: Parquet tables, CSV files, workbook files.
* ``functions`` column expressions (flags, recodes, bands, keys, text cleaning).
* ``operators`` DataFrame operators: report-sheet structure, joins, aggregations, ranking.
* ``plans``     the curation pipelines, reports, data-quality audits and whole jobs.
* ``streaming`` incremental versions of the census and death jobs.
"""

__version__ = "0.1.0"

"""playledger: daily music-usage ingestion on Spark.

Turns store usage reports into validated fact tables with composable
``DataFrame -> DataFrame`` steps:

* ``sources``    read report lines, lookup tables and stored stages; write sinks.
* ``functions``  column expressions: identifier normalisers, hashes, check messages.
* ``operators``  cleansing, row numbering, catalogue preparation, product matching,
                 dictionary mapping, validation, metrics and reconciliation.
* ``plans``      end-to-end jobs: structure, enrich, retry, daily run, summaries.
* ``streaming``  structuring of report files as they arrive.
"""

__version__ = "0.1.0"

"""Card-scan attendance intake on Spark.

Students register an access card; readers upload a lesson's scans as one JSON
request. This package turns logs of such requests into the stored ``student``,
``attendance_session`` and ``attendance_event`` tables, with one outcome per
request, and offers the reports, audits and deletes that keep those tables
useful. Every job is a DataFrame plan: Catalyst and AQE choose the physical
strategy, and no rows pass through Python.
"""

__version__ = "0.1.0"

"""Named jobs.  Each job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per input table
(``crime_reports``, ``crime_report_updates``, ``arrests``, ``category_rules``).
Jobs that publish files take an optional ``out_dir``; by default they write
under :func:`blotter.session.job_output_dir`.
"""

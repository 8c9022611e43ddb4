"""End-to-end jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the documented
defaults. Jobs that must leave files behind (cleaned tables, side outputs, models) write
them under :func:`txnscore.session.output_dir` and return the DataFrame read back from
what they wrote, so the caller gets a short lineage.
"""

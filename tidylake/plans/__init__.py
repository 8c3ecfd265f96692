"""Jobs and reports of the lake.

Functions named after a report take ``(spark, tables_dir)``: ``tables_dir`` holds
the raw inputs as Parquet tables (``crossings_raw``, ``work_lines``,
``api_pages``, ``run_audit``). Jobs that write put their output in a fresh lake
folder under the session's shared workspace and return what they wrote, read back.
"""

"""Jobs over a folder of raw tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``interactions.parquet``, ``users.parquet``, ``apps.parquet`` and
``rec_requests.parquet``. Jobs that store tables keep them under the session's shared
checkpoint folder (see ``appgrove.session``).
"""

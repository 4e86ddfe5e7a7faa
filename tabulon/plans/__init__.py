"""The analyses, one module per domain.

Each module holds lazy DataFrame-to-DataFrame functions, ``run_*(spark, base_dir)`` entry points that read
the Parquet tables stored under ``base_dir``, and, where one exists, DuckDB SQL that states the same result
for tests.
"""

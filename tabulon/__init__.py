"""tabulon: lazy, composable PySpark jobs for loading, repairing and analysing tabular data.

Modules:

- ``tabulon.sources``   readers, writers, snapshots and write audits
- ``tabulon.functions`` column expressions (text, calendar, geography, money)
- ``tabulon.operators`` relational building blocks (top-n, arg-max, extremes, unions, row changes, regression)
- ``tabulon.plans``     the analyses, one module per domain, each with a ``run_*(spark, base_dir)`` entry point
- ``tabulon.streaming`` Structured Streaming jobs over folders of arriving files

Every operator returns a lazy DataFrame; only writers, model fitting and stream runners start jobs.
"""

__version__ = "0.1.0"

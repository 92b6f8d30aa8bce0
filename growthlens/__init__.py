"""growthlens: Spark jobs for app-store catalogs and direct-to-consumer campaign analytics.

Subpackages:
- functions: column expressions (number parsers, text cleaners, display formats)
- sources:   fixed-schema readers for the raw feeds, workbook and store API connectors, writers
- operators: DataFrame-to-DataFrame building blocks (conform, score, rank, parse, render)
- plans:     the jobs themselves, each a function of (spark, data_dir)
- streaming: incremental, restartable versions of the ingest jobs
"""

__version__ = "0.1.0"

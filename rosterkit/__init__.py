"""rosterkit: curate repeatedly delivered provider roster feeds into trusted tables on Spark.

The library is a set of DataFrame operators (``functions``, ``operators``, ``sources``)
and the provider curation built from them (``plans``): bronze, validated, rejects,
clean, dimension, file quality, type-2 history, audit tables and data checks, both as
one-shot builds and as incremental runs per delivery. ``streaming`` holds the
Structured Streaming variants of the ingest and merge steps.
"""

__version__ = "0.1.0"

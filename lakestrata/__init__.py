"""lakestrata: layered batch and streaming analytics on Spark.

Raw page responses and JSON Lines snapshots land in a raw layer, are cleaned
and deduplicated into a country-partitioned clean table, and are summarised
into small published tables. Every step is a DataFrame transformation, so
Catalyst plans, prunes and parallelises it; only sources and sinks trigger
jobs.
"""

__version__ = "0.1.0"

"""Writers for the raw, clean and summary layers."""

from lakestrata.sinks.files import (WriteReport, export_named, partition_column, write_jsonl,
                                    write_partitioned, write_single)

__all__ = ["WriteReport", "export_named", "partition_column", "write_jsonl",
           "write_partitioned", "write_single"]

"""Sources and sinks: declared-schema readers, CSV and Parquet writers, JDBC extracts."""

from reelhouse.sources.tables import RentalSource, read_source

__all__ = ["RentalSource", "read_source"]

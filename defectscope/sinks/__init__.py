"""Writing result tables."""

from defectscope.sinks.tables import job_folder, write_table

__all__ = ["job_folder", "write_table"]

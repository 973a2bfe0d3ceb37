"""Writers for catalog snapshots, derived tables and reports."""

from omniscore.sinks.snapshot import checkpoint_root, new_run_folder, read_report, write_report, write_table

__all__ = ["checkpoint_root", "new_run_folder", "read_report", "write_report", "write_table"]

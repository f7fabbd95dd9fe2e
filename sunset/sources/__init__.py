"""Reading tables and describing them: Parquet or JDBC sources, the column
catalog, the declared links between tables, and the ingest job."""

from sunset.sources.catalog import catalog_columns
from sunset.sources.links import Link, links_frame
from sunset.sources.tables import TableSet, read_jdbc, read_table
from sunset.sources.workdir import new_run_dir, work_root

__all__ = [
    "Link",
    "links_frame",
    "TableSet",
    "read_jdbc",
    "read_table",
    "new_run_dir",
    "work_root",
]

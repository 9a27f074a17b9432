"""Table loading and checks, catalog listings, CSV and JDBC input and output."""

from rewardseg.sources.database import read_database, write_database
from rewardseg.sources.files import (
    SEGMENTATION_SCHEMA,
    read_csv,
    read_segmentation,
    write_csv,
    write_segmentation,
)
from rewardseg.sources.tables import (
    EXPECTED_COLUMNS,
    TABLE_NAMES,
    SchemaMismatch,
    Tables,
    check_schema,
    expected_schema,
    load_tables,
    load_tables_checked,
    row_counts,
    table_column_lists,
    table_columns,
    table_summary,
    tables_from_views,
)

__all__ = [
    "EXPECTED_COLUMNS",
    "SEGMENTATION_SCHEMA",
    "TABLE_NAMES",
    "SchemaMismatch",
    "Tables",
    "check_schema",
    "expected_schema",
    "load_tables",
    "load_tables_checked",
    "read_csv",
    "read_database",
    "read_segmentation",
    "row_counts",
    "table_column_lists",
    "table_columns",
    "table_summary",
    "tables_from_views",
    "write_csv",
    "write_database",
    "write_segmentation",
]

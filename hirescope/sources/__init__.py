"""Table scans, sinks and the shared work area."""

from .postings import current_postings, load_postings, posting_view
from .sinks import append_rows, merge_by_key, write_messages
from .tables import SchemaMismatch, check_schema, ensure_table, read_table, scan_table, table_path
from .workspace import materialize, new_run_dir, work_root

__all__ = [
    "SchemaMismatch",
    "append_rows",
    "check_schema",
    "current_postings",
    "ensure_table",
    "load_postings",
    "materialize",
    "merge_by_key",
    "new_run_dir",
    "posting_view",
    "read_table",
    "scan_table",
    "table_path",
    "work_root",
    "write_messages",
]

"""Sources: the line tables, delimited files and input tables."""

from recordprep.sources.delimited import read_delimited, write_delimited
from recordprep.sources.lines import EXPECTED_HEADER, RECORD_FIELDS, data_lines, records, split_lines
from recordprep.sources.tables import read_table, table_path

__all__ = ["EXPECTED_HEADER", "RECORD_FIELDS", "data_lines", "read_delimited", "read_table",
           "records", "split_lines", "table_path", "write_delimited"]

"""Table, workbook, document and notification sources, and the sinks."""

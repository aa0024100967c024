"""Sources and sinks: declared input schemas, table reads, the vector table and exports."""

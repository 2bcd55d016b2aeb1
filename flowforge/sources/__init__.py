"""Sources and sinks: tables, packet exports, flow CSVs, capture files, writers."""

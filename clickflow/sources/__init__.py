"""Sources and sinks: raw log lines, typed action and ad tables, output folders."""

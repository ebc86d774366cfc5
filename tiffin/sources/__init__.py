"""Sources and sinks: input tables, the landing zone, CSV scans and exports."""

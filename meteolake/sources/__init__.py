"""Sources and sinks: stored tables, the bronze archive, silver, gold and history."""

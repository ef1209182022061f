"""DataFrame -> DataFrame operators: versions, indicators, snapshot, report, quality and history."""

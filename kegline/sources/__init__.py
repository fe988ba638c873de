"""Sources and sinks: the paged API tables and the lake layers."""

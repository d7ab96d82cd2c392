"""Sources and sinks: typed table readers, raw-line parsing, text folders."""

"""Sources and sinks: catalog tables, the file listing, sidecars, tags, batches, and table writes."""

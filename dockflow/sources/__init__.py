"""Sources and sinks: the raw tables, the JSON landing zone and table writes."""

"""Jobs that compose operators with table reads and writes."""

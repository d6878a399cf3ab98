"""Data quality of stored bars: the null, duplicate, range and gap checks, and the gate in front of the lake."""

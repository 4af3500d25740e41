"""Tables updated incrementally by streaming jobs."""

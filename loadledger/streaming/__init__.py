"""Structured Streaming jobs that incrementally update stored tables.

Meter data can arrive hours or weeks late, and some device clocks jump back by years, but every row
must be processed. Watermarks would drop these rows, so none are used. Spark's state store holds
only state bounded by the number of time periods or meters. State that grows with row count is kept
in partitioned tables, and each micro-batch reads and writes only the affected partitions.
"""

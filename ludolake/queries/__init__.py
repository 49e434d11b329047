"""Jobs and reports, each exposed as a function of ``(spark, snapshot_dir)`` returning its result.

Snapshots are read-only. Jobs that write use a new lake in scratch space and return the output read
back from it, so each one is a dry run on real data.

A ``<NAME>_SQL`` constant next to a function is the equivalent DuckDB query over the snapshot's
tables. It favors readability over speed, and the tests check that both return the same result.
"""

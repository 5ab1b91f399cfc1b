"""storylake: a Spark-native lake and report engine for daily snapshots of ranked news stories.

The package is a set of functions from DataFrame to DataFrame, with I/O at the edges:

* ``functions``  -- column expressions (white-space stripping, root domain, date parts, JSON typing).
* ``sources``    -- reading the input tables, the partitioned JSON lake, its catalog table and manifests.
* ``operators``  -- ingest steps (rank cut, fetch lookup, parse, filter, normalise, quarantine) and reports.
* ``streaming``  -- Structured Streaming forms of the incremental load and the running audits.
* ``plans``      -- runnable jobs: each takes a session and the folder holding the input tables.
"""

__version__ = "0.1.0"

"""ferrylane: move tables between systems with Spark, and audit every move.

Sources (JDBC databases, files, catalog tables) are read with projection and
filters applied at the source and large reads split across tasks; targets are
catalog tables written by overwrite, append, ignore or errorifexists, plain or
partitioned; jobs run many table specs, one failure not stopping the rest; and
every attempt can be recorded in an audit table with reports over its history.
"""

__version__ = "0.1.0"

"""voltfleet: Spark-native warehouse jobs for an electric bus operator.

Every job is a lazy ``DataFrame -> DataFrame`` plan built from the DataFrame
API, so Catalyst can push filters into the Parquet scans, prune columns and
pick join strategies.  The sub-packages are:

* ``sources``   - declared schemas and readers for landed feeds and files;
* ``functions`` - column expressions (text folding, time parsing, ratios);
* ``operators`` - reusable temporal operators: as-of join, carried values,
                  sessions, interval expansion, robust outlier flags, loads;
* ``plans``     - the warehouse jobs composed from the operators;
* ``streaming`` - Structured Streaming versions of the polling jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

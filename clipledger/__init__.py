"""clipledger: Spark jobs for video-channel reporting data.

The package loads daily revenue, activity and audience report files and a
video catalogue into partitioned tables (in batch or as restartable streams),
applies change records, reconciles catalogue snapshots, rewrites table
layouts, ranks videos by revenue and prepares label profiles, training sets,
correlations and models.  Everything is expressed with the public DataFrame,
SQL, Structured Streaming and MLlib APIs so Catalyst plans the work.

Sub-packages:

* ``sources``   readers for tables, landed CSV folders and JDBC databases
* ``sinks``     table, CSV and JSON writers with replace / create-once rules
* ``functions`` column expressions (date keys, lenient date parsing, type conforming)
* ``operators`` reusable DataFrame operators (profiling, sketches, merges,
  reconciliation, layout rewrites, correlation)
* ``plans``     end-to-end jobs over the report tables
* ``streaming`` Structured Streaming ingestion jobs
"""

__version__ = "0.1.0"

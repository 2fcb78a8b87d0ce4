"""sparkmill: batch and streaming analytics over raw text feeds on Apache Spark.

The library turns delivered text files (words, fixed-width weather records,
year readings, key/value pairs, patient CSV exports, listening logs, call
detail records and adjacency-list graphs) into typed tables and the reports
built on them.  Every job is a composition of DataFrame operations so that
Catalyst plans it and the work is partitioned across the cluster.

Input tables of lines share one shape: ``src_file`` (path of the delivered
file), ``byte_pos`` (offset of the line in that file) and ``value`` (the line
text).  :mod:`sparkmill.sources.lines` reads such tables from Parquet or from
raw text files.
"""

__version__ = "0.1.0"

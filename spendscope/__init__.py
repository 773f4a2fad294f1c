"""spendscope: procurement-spend analytics on Spark DataFrames.

The package measures how much of the federal market a contract vehicle could
address, prices every (code pair, supplier profile) key a vehicle covers, and
trims each vehicle's rarely used lines of business before splitting its market
by small-business and ownership status.

Layout:

* ``schema`` -- declared schemas of the input tables.
* ``functions`` -- column expressions (fiscal years, keys, text cleaning).
* ``sources`` -- readers, parsers and writers of tables and text files.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans`` -- whole jobs over a folder of tables, one function per report.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]

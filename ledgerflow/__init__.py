"""ledgerflow: sales reporting and spreadsheet ingestion on Apache Spark.

Subpackages:

* ``functions`` — column functions that read the text-typed source values;
* ``sources`` — table scans and the landed-workbook decoder;
* ``sinks`` — table creation, appends, staged rebuilds and CSV export;
* ``operators`` — joins, cleaning, quality checks, summaries, sketches, graphs;
* ``plans`` — the reports, audits, loads and models built from them;
* ``streaming`` — incremental versions of the loads and running totals;
* ``jobs`` — one entry point per job, taking a session and a tables folder;
* ``python -m ledgerflow`` — the command line: run a job to a table or CSV,
  load landed workbooks, publish typed tables, bucket or partition the sales.
"""

__version__ = "0.1.0"

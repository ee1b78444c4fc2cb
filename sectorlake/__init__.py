"""Company turnover by economic activity, as Spark jobs.

The package stages the business register's annual-report extracts and the tax
board's quarterly turnover files, builds a small star schema (two dimensions and
one fact table with a row per report and activity) and answers sector questions
on it.  Everything runs as DataFrame jobs; Python code runs on executors only
where a file format has no Spark reader (ZIP archives, HTML pages, workbooks).

Layout:

- ``functions``: column expressions (amounts, dates, file-name tokens, codes).
- ``sources``: readers for the line tables, landed files and portal pages.
- ``operators``: staging, dimensions, facts, validation and history operators.
- ``plans``: the warehouse, its refresh, and the business reports.
- ``streaming``: incremental ingestion with Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# The Python functions Spark runs on executors (file decoders, URL
# resolution) are pickled by value, so executors need not have this package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""docsort: Spark jobs that prepare labelled clinical-report corpora, train and
evaluate linear text classifiers, and classify documents into a per-user report log.

Every public function maps DataFrames (or Columns) to DataFrames (or Columns), so
Catalyst sees one plan per job and pushes filters and projections into the scans.
"""

__version__ = "0.1.0"

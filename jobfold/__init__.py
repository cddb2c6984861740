"""jobfold: job-vacancy capture data as Spark jobs.

Turns captured career-site pages into typed vacancy records, keeps a
versioned raw log of them, and builds a core layer, enrichment and marts on
top. Every job is a DataFrame -> DataFrame function; see the README.
"""

__version__ = "0.1.0"

"""rosterkit: cleaning, de-duplication, features and reports for workforce
records, written as Spark DataFrame jobs."""

__version__ = "0.1.0"

"""quadro: Spark jobs for yearly school-census microdata.

The library finds the newest release on stored portal pages, routes the CSV
members of its archives to three tables, lands them as text, types and checks
them, replaces history rows by key, runs quality checks and builds a wide table
of school infrastructure and enrolment indicators with ranked, formatted
reports.  Every step is a DataFrame transformation, so Spark partitions,
shuffles and optimises the work.
"""

__all__ = ["census", "spec"]

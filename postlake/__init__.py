"""postlake: a Spark-native lake for social-media posts.

Raw scraped post files and feeds are normalized into post documents, landed in a
bronze table, flattened into silver tables (posts, comments, hashtags, mentions)
and summarised into gold engagement reports.  Every step is a DataFrame function
that runs on plain Apache Spark; the ``plans`` package holds the runnable jobs.
"""

__version__ = "0.1.0"

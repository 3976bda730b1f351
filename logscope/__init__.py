"""logscope: HTTP access log analytics on Apache Spark.

Raw Common Log Format lines become a typed request log, which feeds traffic,
status, host, path, session and not-found reports. Everything is expressed
with the DataFrame API so Spark plans, distributes and optimizes the work.
"""

__version__ = "0.1.0"

"""subscope: recurring-revenue analytics on Apache Spark.

Revenue, churn, cohort, engagement, plan-movement and support metrics over
eight subscription-business tables, plus validated loading from INSERT-dump
text, data-quality checks, reusable SQL views, physical-layout jobs and
streaming summaries.  Every query is a lazy DataFrame built from Spark's own
operators, so Catalyst and AQE plan and run it at any scale.
"""

from subscope.model import SCHEMAS, Tables, read_tables

__all__ = ["SCHEMAS", "Tables", "read_tables"]

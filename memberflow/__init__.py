"""memberflow: member analytics and master-table loading on Spark.

The library reads a forum's member export and change feed, repairs and
classifies e-mail addresses, computes reports on birthdays, sign-ups,
providers, IP ranges and referrals, and keeps a typed master member table
current by merging keyed increments.  Every transformation is a lazy
``DataFrame -> DataFrame`` or ``Column -> Column`` function built from
Spark's own expressions, so Catalyst plans, prunes and parallelises it.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming", "jobs"]

"""fleetwatch: fleet predictive maintenance on Spark.

Turns landed sensor files, daily utilization KPIs and an operational
interruption log into labelled aircraft-day features, trains and validates a
decision tree on them, and scores aircraft-days for the risk of an
unscheduled interruption within the next seven days.

Every step is a ``DataFrame -> DataFrame`` function that runs on the caller's
own ``SparkSession``; I/O stays at the edges (``fleetwatch.sources``) and the
end-to-end jobs live in ``fleetwatch.plans``.
"""

from fleetwatch.config import FEATURES, KEY, LabelRule, SplitRule, TreeParams

__version__ = "0.1.0"

__all__ = ["FEATURES", "KEY", "LabelRule", "SplitRule", "TreeParams", "__version__"]

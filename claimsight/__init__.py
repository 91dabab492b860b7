"""claimsight: health-insurance claims analytics and fraud signals on Spark.

Raw claim deliveries (files or a keyed message topic) land in a date-partitioned Bronze table,
are deduplicated and cleaned into Silver, rolled up into Gold provider tables with a billing-spike
rule, exported to a serving mart and checked for quality along the way. Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"

"""promolens: sales-promotion analytics for outlet reports on Apache Spark.

Outlets report bottles (``botol``) or cartons (``dus``) of oil sold and gifts
handed out.  The library cleans those report logs, totals liters per outlet,
sets totals beside historical baselines, turns totals into gifts earned under
per-outlet threshold rules, and tracks the stock that remains.  Every operator
is a lazy ``DataFrame -> DataFrame`` transformation; the only actions are the
sinks and the explicit integrity checks that must fail a job.

Sub-packages:

* ``sources``   -- declared-schema readers, rule loaders, CSV intake, sinks.
* ``functions`` -- column expressions: measure/date parsing, unit math, labels.
* ``operators`` -- cleaning, sales, rewards, giveaways, intake, data quality.
* ``plans``     -- end-to-end jobs over a folder of tables, and dashboards
                   that publish several tables from one read.
* ``streaming`` -- Structured Streaming intake and live totals.
"""

__version__ = "0.1.0"

"""clicksift: find and remove automated traffic in web clickstreams with Spark.

Two jobs are built from composable ``DataFrame -> DataFrame`` steps:

* declared bots: collect recent user agents from the site hit tables, drop the
  ones already in the bot registry, let four rule-based detectors vote on the
  rest and publish the new bots as a delta (``clicksift.plans.discovery``);
* disguised bots: rebuild sessions from raw hits, derive behavioural features,
  score the sessions with an outlier model and a positive-unlabelled
  classifier, and write a review list (``clicksift.plans.behaviour``).

Every step runs as a Spark plan; only rule tables and model summaries of a
bounded size ever reach the Spark driver.
"""

__version__ = "0.1.0"

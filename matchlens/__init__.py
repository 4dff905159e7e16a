"""matchlens: match, roster and feed analytics for five-against-five games on Spark.

Subpackages:

- ``functions``: column expressions (team sets, pairs, rate arithmetic);
- ``operators``: DataFrame-to-DataFrame building blocks (bridges, counts,
  checks, order statistics);
- ``sources``: readers for the input tables and the landed JSON feed, and the
  table store the loader writes to;
- ``plans``: end-to-end reports and the incremental load;
- ``streaming``: the load and the reports as Structured Streaming jobs.

``matchlens.jobs`` wires them into runnable jobs over a folder of tables.
"""

"""strata: a layered warehouse for a game shop's operational extracts, built on Spark.

Extracts of four dimensions and three event tables move through a staging layer (``tmp``), an
append-only history (``raw``) and three wide, month-partitioned marts, with data-quality checks,
reports and player analytics on top. See the README for the layout and how to run it.
"""

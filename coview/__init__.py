"""coview: item-to-item recommendations and clickstream reports on Spark.

The library turns a shopping site's page-view log into user-item
interactions, counts visitors and co-visits, ranks each item's nearest
neighbours by Jaccard similarity, keeps those tables current in batches or
with Structured Streaming, reports product click-outs and site-search terms,
and publishes recommendations to a serving table.

Everything is a DataFrame transformation over built-in Spark expressions;
I/O sits at the edges (``coview.sources``) and the multi-step jobs that
write committed snapshots live in ``coview.plans`` and ``coview.streaming``.
"""

__version__ = "0.1.0"

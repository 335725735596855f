"""Co-occurrence graphs from web-crawl text, built and queried with Spark.

The package reads crawl archives (or a table of crawl records), keeps pages
of chosen domains, finds the dictionary entities (such as place names) each
page mentions, links entities named on the same page into a weighted graph,
and answers degree-of-separation questions on it. A second family of jobs
prepares saved graphs for maps: attributes from a gazetteer, rescaled
weights, large-place subgraphs, weight statistics and region outlines.

Subpackages:

* ``sources``   – readers and writers (crawl files and tables, gazetteer,
  saved edges and adjacency, GeoJSON outlines);
* ``functions`` – reusable column expressions;
* ``operators`` – DataFrame-to-DataFrame operators;
* ``plans``     – composed jobs and table-folder entry points;
* ``streaming`` – incremental versions of the crawl jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

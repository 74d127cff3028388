"""shelfmark: a Spark-native bibliographic warehouse.

The library turns raw publication dumps (journal articles and conference
papers), two venue ranking lists and a research-field code sheet into a
typed star schema, and answers profile, search, trend, ranking and
data-quality questions over it.  Every operator is a function from
DataFrames to DataFrames; nothing is collected to the driver except
parameters, page-sized results and partition-count-sized bookkeeping.

Layout:

* ``functions``  column expressions: text cleaning, title normalisation,
  acronym rules, booktitle canonicalisation, the token-set similarity.
* ``sources``    readers of the raw inputs and the delimited-text
  interchange format of the warehouse.
* ``operators``  relational building blocks: ingest and quarantine, entity
  resolution joins, star building, aggregates, paging, time series and
  quality audits.
* ``plans``      composed jobs: the warehouse build and refresh, the
  parameterised queries and the chart datasets.
* ``streaming``  a file-arrival trigger for the full refresh.
"""

__version__ = "0.1.0"

"""reelrank: a Spark-native title recommender and the ingest chain that feeds it.

The package reads rating exports (CSV), rating topics (JSON messages), landed
text files and XML list exports, cleans and de-duplicates them, keeps a ratings
table current, and ranks unseen titles for a person with user-based nearest
neighbours. Every step is a DataFrame, Spark SQL or Structured Streaming job.

Subpackages:

* ``functions`` - column expressions: strict integer parsing, message codec,
  day keys.
* ``sources``   - readers for the export, profiles, XML exports, landed days
  and the message topic.
* ``operators`` - relational building blocks: cleaning, de-duplication,
  co-rating moments, similarity presets, neighbour selection, scoring, merges.
* ``plans``     - complete batch and warehouse jobs built from the operators.
* ``streaming`` - replay, landing and continuously maintained tables.
"""

__version__ = "0.1.0"

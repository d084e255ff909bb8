"""Spark-native pipeline that turns versioned registry releases into life-event tables.

Layers:

* manifest: one row per raw release file, with period, version, access and ingest state;
* bronze: the raw rows of each selected release with upper-cased names and declared
  missing values cleared, plus a dictionary of each file's variables;
* silver: every release reshaped into events ``(<ENTITY>_ID, EVENT, DATE, RELATIONS, NOTE)``
  with attributes classified as categorical or continuous and missing-value codes cleared.

Everything is expressed with the DataFrame API; only small per-release profiles and
configuration tables are brought to the Spark driver.
"""

__version__ = "0.1.0"

"""tidemark: Spark-native loading, normalising and reconciliation of landed data.

The package turns four kinds of ELT work into DataFrame jobs:

* load-once ingestion of CSV "pack" files from a drop folder into raw,
  staging and mart tables (batch and Structured Streaming);
* landing of paged JSON API responses as JSON envelopes, with run
  validation, snapshots and upserts;
* flattening and re-shaping of nested records;
* bronze/silver reconciliation by SHA-256 row checksums and
  order-independent table digests.

Every operator takes and returns DataFrames, so it composes with
``DataFrame.transform``. Jobs in :mod:`tidemark.plans` wire operators to
tables and targets.
"""

__version__ = "0.1.0"

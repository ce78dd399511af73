"""Writers: Parquet tables, routed and evolving appends, delimited and JSON files, API updates."""

"""Writers for versioned Parquet tables, the warehouse and the export of unclassified lines."""

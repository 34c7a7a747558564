"""Reading source tables (Parquet, JDBC), exporting and previewing results."""

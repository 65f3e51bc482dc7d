"""Writers: warehouse tables, named feed files, CSV folders and JDBC."""

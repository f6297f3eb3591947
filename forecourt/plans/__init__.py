"""ETL jobs that combine operators with reads and writes to keep the warehouse up to date."""

"""Jobs: each function takes ``(spark, root)``, reads the tables under ``root`` and
returns the job's result DataFrame. Reference SQL (DuckDB dialect, over views
named like the tables) sits beside the jobs whose result it states."""

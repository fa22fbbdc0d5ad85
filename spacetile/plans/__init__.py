"""Jobs over a folder of raw tables, one ``run_*(spark, data_dir)`` function per query."""

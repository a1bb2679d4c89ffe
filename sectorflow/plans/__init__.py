"""Jobs over the stored tables: each takes (spark, tables_dir) and returns a DataFrame.

A tables folder holds one Parquet file per table (``instruments``,
``daily_bars``, ``ticks``, ``fundamentals``, ``strategies``,
``api_requests``). These functions pick the standard parameters of each job
and chain the operators.
"""

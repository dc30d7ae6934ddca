"""Result storage: transactional Parquet tables, views, materialized results and snapshots."""

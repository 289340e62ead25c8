"""Jobs over a folder of shop tables: each takes (spark, data_dir) and returns a DataFrame."""

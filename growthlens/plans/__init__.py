"""Jobs as functions of (spark, data_dir) returning lazy DataFrames."""

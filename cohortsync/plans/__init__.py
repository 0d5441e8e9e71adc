"""The jobs: functions of (spark, data_dir) returning DataFrames, and the study configuration."""

"""Ready-made jobs. Each takes ``(spark, data_dir)``, reads the raw tables under ``data_dir`` and
returns a DataFrame; nothing is collected to the driver."""

"""Statistical models. Data is aggregated in Spark; only parameters are collected to the driver."""

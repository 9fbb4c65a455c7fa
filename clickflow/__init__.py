"""clickflow: PySpark jobs and operators for clickstream, ad-click and service logs."""

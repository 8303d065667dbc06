"""Load, report on, cluster and classify police incident records with Apache Spark."""

"""DataFrame -> DataFrame building blocks. All are lazy: building a plan
runs no Spark job."""

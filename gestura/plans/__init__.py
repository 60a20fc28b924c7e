"""Jobs: each takes a SparkSession and the folder holding the tables and
returns a DataFrame. SQL constants beside them state the same results in
plain SQL over the same tables and are used to test the jobs."""

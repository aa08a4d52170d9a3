"""Jobs: each function takes a SparkSession and the folder holding the input
tables and returns the job's result as a DataFrame.  Jobs that must leave a
table behind write it under the session's shared folder and return it read
back from there."""

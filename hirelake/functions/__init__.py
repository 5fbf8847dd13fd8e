"""Column expressions shared by the jobs; all run inside the JVM except the
Unicode normalisation helper, which is an Arrow-batched pandas UDF."""

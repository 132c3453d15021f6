"""End-to-end jobs over a folder of exports: every public function takes a
SparkSession and the folder's location and returns a lazy DataFrame (or runs
a job that writes output)."""

"""Runnable jobs and reports. Each takes a SparkSession and the folder of input tables."""

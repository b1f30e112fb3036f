"""Query plans and jobs over a folder of monitoring tables.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; jobs that publish tables also take an output folder.
"""

"""Whole jobs: each takes a SparkSession and the folder holding the input tables.

Every job returns its result as a DataFrame. Jobs that also publish files (rankings as
text, quarantines, exported vectors) write them below a fresh folder in the session's
checkpoint directory, or below ``out_dir`` when one is given.
"""

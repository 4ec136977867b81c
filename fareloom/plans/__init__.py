"""The jobs, grouped by subject.

A job has up to three layers: a function from DataFrames to a DataFrame, a ``store_`` function that
keeps its result in a folder and resumes there, and a ``run_`` function of a session and a data
folder that reads the inputs and does all of it.
"""

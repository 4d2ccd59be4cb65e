"""The insurance jobs, composed from the generic operators.

Each public function takes DataFrames (and, for jobs that write, output
locations) and returns a DataFrame. ``vitalake.plans.queries`` binds them to
the raw tables of a lake folder.
"""

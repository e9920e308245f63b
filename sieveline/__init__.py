"""sieveline: quality-control data, features, models and monitoring for an assembly line, on Spark.

``sieveline.plans`` holds the jobs (each takes a SparkSession and a folder of
feed tables and returns a DataFrame); ``sieveline.operators``,
``sieveline.streaming``, ``sieveline.functions`` and ``sieveline.sources`` hold
the reusable DataFrame operators they are built from; ``sieveline.presets``
holds the assembly-line schema, rules and features.
"""

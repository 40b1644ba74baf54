"""Batch and streaming Apache Spark pipelines that build artist leaderboards from social posts.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
tables, ``streaming`` long-running jobs and ``models`` machine learning models. ``plans`` combines them into
ready-to-run jobs over a directory of tables. ``llm`` is a separate package that prepares text for LLM training.
"""

__version__ = "0.1.0"

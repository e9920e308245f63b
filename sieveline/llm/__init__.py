"""Operators that turn a web-text corpus into training data for language models.

Each module holds one operator with its own interface; ``queries`` applies them
to a folder of corpus tables. Python code that runs in tasks works on Arrow
batches, so executors need this package on their Python path.
"""

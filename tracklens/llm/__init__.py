"""Training-data jobs: clean, deduplicate, score and pack text documents.

Each module holds one operator as a function of DataFrames; `queries` applies
them to a ``documents`` table. Text is worked on in Arrow batches with numpy,
and everything that has to meet across documents meets in a Spark shuffle.
"""

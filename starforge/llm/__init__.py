"""Operations that turn a raw text corpus into training data.

Every module holds one operator with its own interface; ``queries`` applies them to the
tables of a data folder. Work is split by Spark; inside a task, texts are processed as
whole Arrow batches.
"""

"""Curbline ingests and aggregates monthly taxi trip feeds and models demand on Spark.

``functions``
    Column expressions.
``operators``
    DataFrame-to-DataFrame transformations.
``models``
    Demand models and their evaluation.
``sources``
    Readers and writers for deliveries, tables and saved models.
``plans``
    Batch jobs that read from and write to storage.
``streaming``
    Streaming jobs that update tables as files arrive.
``queries``
    Predefined reports over an archive of deliveries.
``llm``
    Optional operators that prepare text corpora for training language models.
"""

"""wordmill: text analytics on Spark DataFrames, ML pipelines and Structured Streaming.

Text arrives as tables, CSV drop folders, message topics, mailbox exports or fetched
web pages; it is reduced to ``(id, text)``, annotated with sentences, tokens, spelling
corrections, lemmas, stems, parts of speech, sentiment and named entities, and the
results are written to tables, files or a keyed store. Every job is a Spark plan, so
one annotation chain runs in batch or on a stream.

Package layout:

* ``functions``  column expressions and the small per-row helpers behind them
* ``operators``  annotation stages (``pyspark.ml`` transformers and estimators) and
                 relational operators on text tables
* ``sources``    readers: tables, CSV, topics, mailbox exports, web fetches
* ``sinks``      writers: tables, files, the keyed store
* ``streaming``  the streaming jobs
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"

"""cellscope: column profiling, semantic column typing and service-request
analysis for messy open-data lakes, written as Spark DataFrame plans.

Every operator takes and returns DataFrames built from Spark's own
functions, so the same code profiles one small table or a whole lake on a
cluster.  Sub-packages:

* ``sources``   readers for the lake tables and for raw files (TSV, value/count
                files, dictionaries, hand labels) and the report writers;
* ``functions`` column expressions: whitespace rules, cell typing, date
                parsing, pattern and keyword rules, character n-grams;
* ``operators`` relational operators: frequencies, statistics, fuzzy lookup,
                naive Bayes, the labelling cascade, evaluation, service requests,
                similarity and sketches;
* ``plans``     join strategy helpers, iterative graph plans and the end-to-end
                jobs that write their outputs;
* ``streaming`` Structured Streaming versions of the incremental jobs.

``cellscope.lake`` exposes one function per query, taking a SparkSession and
the folder that holds the lake's Parquet tables.
"""

__version__ = "0.1.0"

"""sparkveil: remove identifying content from tables, photos and video frames with Spark.

The library is a set of DataFrame -> DataFrame functions and Column helpers:

* ``sparkveil.functions``  column expressions (value text, prefix masks, salted hashes,
  box layouts) and the small per-image NumPy helpers used inside Arrow batches;
* ``sparkveil.sources``    readers and writers (parquet tables, CSV releases, uploaded
  CSV text, encoded photos, decoded video frames);
* ``sparkveil.operators``  the table, photo, training and video operators;
* ``sparkveil.plans``      end-to-end jobs that chain operators and write releases;
* ``sparkveil.streaming``  Structured Streaming versions of the release jobs.
"""

__version__ = "0.1.0"

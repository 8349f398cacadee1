"""tally: triangle counting and item-frequency statistics as Spark jobs.

Two families of work, each expressed as DataFrame / Structured Streaming plans:

* graphs given as edge lists: cleaning, degrees, exact triangle counts and
  listings, colour- and partition-sampled estimates, clustering and trussness;
* integer item streams: exact frequencies, count sketches, second moments,
  top-K items and the sketch's accuracy, in batch and as checkpointed streams.

Operators take and return DataFrames (``tally.operators``); ``tally.plans``
binds them to stored tables; ``tally.streaming`` runs the incremental versions.
"""

__version__ = "0.1.0"

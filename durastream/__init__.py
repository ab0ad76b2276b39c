"""durastream: restartable stream analytics and storage audits on Spark.

The package turns landed JSON record files, streaming-query checkpoints,
versioned object listings and object-store request logs into DataFrames and
streaming queries.  Every function takes and returns DataFrames (or paths for
the streaming jobs) so that Catalyst plans the work and the cluster runs it.
"""

__all__ = ["session"]

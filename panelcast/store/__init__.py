"""Tables of models, champions and daily sales kept in a folder, versioned by snapshot.

A table here is a folder of numbered snapshots. A writer builds the next
snapshot completely (Spark's commit protocol publishes it only when every
task has finished) and readers take the highest complete snapshot, so a
stopped job leaves the previous version readable and a rerun produces the
same result.
"""

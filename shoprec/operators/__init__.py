"""DataFrame -> DataFrame building blocks.

They read no tables and write no results; iterative and re-used steps cut their
lineage with `checkpoint()` into the cluster's checkpoint folder.
"""

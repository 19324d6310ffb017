"""Decision trees of any depth, used to build forests and gradient-boosted models.

MLlib supports neither random thresholds nor a minimum row count for splitting a node, limits depth to 30, and keeps
the whole model in one process even though a deep tree grows with the data. Here trees are stored as tables and grown
following PLANET (Panda et al., 2009) from *cells*, groups of rows that are indistinguishable to a tree:

* the *trunk* contains the nodes with many cells, split level by level using histograms aggregated by Spark;
* the *branches* are the subtrees below it, each grown in a single task from a bounded number of cells.

Both apply the same ``SplitRules`` to the same exact sums, so the resulting trees do not depend on where the trunk
ends. The ``shallow`` module, which grows all trees of a large, shallow random forest at once, also gives the same trees.
"""

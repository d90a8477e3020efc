"""DataFrame transformations.

Some trigger Spark jobs eagerly: those that group legs sample the data to detect skewed transactions, and
ranking, model fitting and graph algorithms materialize intermediate tables in the shared checkpoint directory.
"""

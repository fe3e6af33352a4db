"""spanforest: minimum spanning forests of large weighted graphs on Spark.

Graphs are held as a vertex DataFrame and an arc DataFrame.  The library
reads adjacency-list text and stored Parquet graphs, validates arcs, and
builds the minimum spanning forest by Borůvka rounds written entirely with
Spark SQL operations (aggregations, joins and windows), cutting lineage
through Parquet in a shared work folder after every round.  The steps of
the computation are also operators in their own right: lightest edge per
vertex, two-cycle detection, contraction, connected components, counts
and weight summaries.
"""

from spanforest.graph import Graph, SchemaError
from spanforest.operators.validate import InvalidArcsError
from spanforest.plans.boruvka import boruvka
from spanforest.plans.components import connected_components
from spanforest.plans.forest import spanning_forest
from spanforest.plans.iteration import WorkDir

__all__ = [
    "Graph",
    "InvalidArcsError",
    "SchemaError",
    "WorkDir",
    "boruvka",
    "connected_components",
    "spanning_forest",
]

"""DataFrame operators: each takes DataFrames and returns a DataFrame.

* ``graph``: cleaning to a simple graph, degrees, summaries, top-K with ties
* ``triangles``: degree-ordered triangle enumeration and what follows from it
* ``coloring``: vertex colourings, same-colour edges, colour triples, edge parts
* ``estimates``: colour and partition estimators, colour-triple counts
* ``frequency``: ranges, frequencies, totals, heavy hitters, top-K, F2
* ``sketch``: count sketches and the estimates and reports built on them
* ``approx``: sampled triangle counts and Misra-Gries heavy hitters
* ``accuracy``: parameter sweeps computed in one plan
* ``skew``: salted joins for keys that hold a large share of the rows
"""

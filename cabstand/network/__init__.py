"""Graph analyses with locations as nodes and routes as edges.

Each analysis scans the trips once to compute edge weights, then runs iterative joins on the graph.
Iterations are checkpointed, so losing an executor recomputes one step rather than the whole run.
"""

"""Jobs that chain operators and land each model as a table.

Each model is written and the next one reads the written table back, which
cuts lineage (an executor lost later recomputes from a table, not from the
raw scan) and lets later models prune partitions and columns.
"""

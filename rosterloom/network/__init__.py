"""The teaching network, a bipartite graph of people and the events they teach at.

No job builds the full person-to-person projection, whose size is quadratic in event size.
"""

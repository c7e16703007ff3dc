"""Analyses of the payment graph, whose nodes are parties and whose edges are payments."""

"""The jobs, one module per subject.

A job is a function of a session and the folder of input tables that returns its result. A job that
publishes also takes a ``Warehouse``; without one it makes a trial run into a new, empty warehouse.
Every job works per office: one office's data never affects another's result.
"""

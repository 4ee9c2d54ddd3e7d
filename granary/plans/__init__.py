"""Warehouse models: the views, stages, vault tables and marts, each a
composition of the generic operators."""

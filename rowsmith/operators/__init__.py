"""Reusable DataFrame -> DataFrame building blocks: joins with fills and strict lookups
(``joins``), cogroups (``grouping``), connected components, sampling, projections, broadcast
size proofs (``sizing``) and the user-function hooks (``udf``)."""

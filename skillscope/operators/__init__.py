"""DataFrame -> DataFrame operators. None of them starts a session or reads
the clock; reference times are arguments. Most are lazy. Iterative and
model-fitting ones (skill graph, FP-growth, learned views, the near-duplicate
join, the split stack ranking) run Spark jobs when called and checkpoint into
the session's checkpoint folder."""

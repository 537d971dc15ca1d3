"""Query operators: pure functions from :class:`~subscope.model.Tables` to a
lazy DataFrame.  None of them triggers a Spark action."""

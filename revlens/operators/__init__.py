"""DataFrame -> DataFrame transformations; none of them triggers an action."""

"""DataFrame-in, DataFrame-out operators of the intake and its reports."""

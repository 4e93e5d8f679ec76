"""DataFrame operators that Spark lacks or that need special handling for data skew.

The operators are independent of the trip and station model. Helper columns are prefixed with an underscore.
"""
